"""Library tests. They generate their own data or read the sample dataset under ``TEST_DATA_DIR``."""
