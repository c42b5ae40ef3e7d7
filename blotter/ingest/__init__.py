"""CSV ingestion into the landing table: type conversion, validation, strict loads and permissive backfills."""
