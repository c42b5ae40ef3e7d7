"""Test CSV record and file parsing against Python's csv module. Inputs are synthetic, some intentionally malformed."""

import csv
import io
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from blotter.functions.csv import count_header_fields, split_record
from blotter.sources.csv_files import assemble_records, export_name, read_lines
from tests.support.compare import to_sorted_tuples, values
from tests.support.rows import create_dataframe

csv.field_size_limit(2**24)

CSV_TOKENS = [
    "a",
    "NULL",
    " ",
    "\t",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "é",
    "\0",
    "\uffff",
    "\ufeff",
]


def generate_random_record(rng: random.Random, tokens=CSV_TOKENS) -> str:
    def generate_field() -> str:
        text = "".join(rng.choices(tokens, k=rng.randrange(5)))
        needs_quotes = text.startswith('"') or any(
            character in text for character in ",\r\n"
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else text
        )

    return ",".join(generate_field() for _ in range(rng.randint(1, 5)))


def parse_export_records(spark, *export_paths) -> list[tuple]:
    records_df = assemble_records(read_lines(spark, list(map(str, export_paths))))
    return to_sorted_tuples(records_df.select("is_header", "text", "is_whole"))


def test_split_record_matches_python_csv_reader(spark):
    rng = random.Random(1)
    texts = [generate_random_record(rng) for _ in range(5000)]
    texts += [
        "",
        " ",
        "#a,b",
        'a"b,c',
        ' "a",b',
        "a,b,c," + "x" * 300_000,
        "a" + "," * 30_000,
    ]

    def parse_first_three(text: str) -> list:
        fields = next(csv.reader(io.StringIO(text, newline="")), [])
        return [field or None for field in [*fields, "", "", ""][:3]]

    records_df = create_dataframe(spark, enumerate(texts), "n int, text string")
    parsed_df = records_df.select(
        "n", "text", split_record(F.col("text"), ["a", "b", "c"]).alias("fields")
    )
    assert to_sorted_tuples(parsed_df.select("n", "text", "fields.*")) == [
        (n, t, *parse_first_three(t)) for n, t in enumerate(texts)
    ]


def test_parsed_value_is_independent_of_record_size(spark):
    expected = {'"PET"TY': "PETTY", '"PET" ': "PET ", 'P"ET': 'P"ET', "PET": "PET"}
    rows = [
        (field, f"1,{field},{'x' * size}") for field in expected for size in (1, 30_000)
    ]
    parsed_col = split_record(F.col("text"), ["a", "b"])["b"]
    actual_df = create_dataframe(spark, rows, "field string, text string").select(
        "field", parsed_col
    )
    assert to_sorted_tuples(actual_df) == sorted([*expected.items()] * 2)


def test_header_width_counts_fields_not_commas(spark):
    expected = {"a,b": 2, 'a,"b,c"': 2, '\ufeff"a,b",c': 2, "a,b,": 3, "": 1, None: 0}
    widths_df = create_dataframe(spark, zip(expected), "header string").withColumn(
        "width", count_header_fields(F.col("header"))
    )
    assert dict(to_sorted_tuples(widths_df)) == expected


@pytest.mark.parametrize("split_bytes", [37, 400, 2**20])
def test_records_are_reassembled_across_split_boundaries(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    rng = random.Random(split_bytes)
    texts = [
        'head,"two\nlines"',
        *(
            generate_random_record(rng, ["a", ",", '"', "\n", "\r\n"])
            for _ in range(250)
        ),
    ]
    texts.insert(100, '1,"' + "looks,like,a,record\n" * 30 + '",2')
    (tmp_path / "export.csv").write_bytes(
        "".join(text + rng.choice(["\n", "\r\n"]) for text in texts).encode()
    )
    assert parse_export_records(spark, tmp_path / "export.csv") == sorted(
        (n == 0, text, True) for n, text in enumerate(texts)
    )


def test_parses_large_field_with_quotes_and_newlines(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    field = '"' * 100_000 + 'a,"b"\n' * 20_000
    (tmp_path / "export.csv").write_text(
        'head\n1,"' + field.replace('"', '""') + '"\n2,x\n'
    )
    records_df = assemble_records(
        read_lines(spark, [str(tmp_path / "export.csv")])
    ).where(~F.col("is_header"))
    fields_df = records_df.select(
        split_record(F.col("text"), ["a", "b"]).alias("fields")
    ).select("fields.*")
    assert to_sorted_tuples(fields_df) == [("1", field), ("2", "x")]


def test_directory_of_part_files_is_read_as_one_export(spark, tmp_path):
    parts_dir = tmp_path / "odd name 100%"
    single_file = tmp_path / "single.csv"
    parts_dir.mkdir()
    for name, text in {
        "part-0": "head\n1\n",
        "part-1": '2,"open\n',
        "part-2": 'closed"\n3',
    }.items():
        (parts_dir / name).write_text(text)
    single_file.write_text("other head\n4\n")
    records_df = assemble_records(read_lines(spark, [str(parts_dir), str(single_file)]))
    by_export = {
        name: [row[1:3] for row in rows]
        for name, rows in itertools.groupby(
            to_sorted_tuples(records_df), lambda r: r[0]
        )
    }
    assert by_export == {
        export_name(spark, str(parts_dir)): [
            (False, "1"),
            (False, '2,"open\nclosed"'),
            (False, "3"),
            (True, "head"),
        ],
        export_name(spark, str(single_file)): [(False, "4"), (True, "other head")],
    }


@pytest.mark.parametrize("split_bytes", [6, 2**20])
def test_unclosed_quote_is_reported_without_buffering_rest_of_file(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    (tmp_path / "export.csv").write_text('"a\nlong\nhead"\n1,"open\n2\n3\n4\n5\n')
    assert parse_export_records(spark, tmp_path / "export.csv") == [
        (False, '1,"open', False),
        (True, '"a\nlong\nhead"', True),
    ]


def test_unused_fields_are_validated_but_not_buffered(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    unused_field = b"line\n" * 2000
    (tmp_path / "export.csv").write_bytes(
        b'head\n1,"a\nb","%s"\n2,c,"%s\xff"\n' % (unused_field, unused_field)
    )
    records_df = assemble_records(
        read_lines(spark, [str(tmp_path / "export.csv")]), fields=2
    ).where("NOT is_header")
    records_df = records_df.withColumn(
        "fields", split_record(F.col("text"), ["a", "b"])
    )
    expected = [("1", "a\nb", True, True), ("2", "c", True, False)]
    assert (
        to_sorted_tuples(records_df.select("fields.*", "is_whole", "is_utf8"))
        == expected
    )
    assert max(map(len, values(records_df, "text"))) < 2000


def test_bom_is_stripped_only_from_header(spark, tmp_path):
    (tmp_path / "parts").mkdir()
    for n, text in enumerate(["﻿head\n﻿1\n", "﻿2\n", "3\n", "﻿4"]):
        (tmp_path / f"parts/part-{n}").write_text(text, encoding="utf-8")
    texts = [text for _, text, _ in parse_export_records(spark, tmp_path / "parts")]
    assert texts == ["3", "﻿1", "﻿2", "﻿4", "head"]


def test_only_records_spanning_splits_are_shuffled(
    spark, configure, no_broadcasts, tmp_path, capsys
):
    configure("spark.sql.files.maxPartitionBytes", 997)
    (tmp_path / "export.csv").write_text("head\n" + '1,"two\nlines"\n2,one\n' * 500)
    original_conf = dict(spark.conf.getAll)
    records_df = assemble_records(read_lines(spark, [str(tmp_path / "export.csv")]))
    assert spark.conf.getAll == original_conf
    records_df.explain()
    within_split_plan, _, cross_split_plan = capsys.readouterr().out.partition(
        "ExistingRDD"
    )
    assert "Exchange" not in within_split_plan
    assert re.findall(r"Exchange|Filter isnotnull\(begun_in", cross_split_plan) == [
        "Exchange",
        "Filter isnotnull(begun_in",
    ]

    configure("spark.sql.files.maxPartitionBytes", 333)
    assert to_sorted_tuples(records_df.groupBy("text").count()) == [
        ('1,"two\nlines"', 500),
        ("2,one", 500),
        ("head", 1),
    ]
