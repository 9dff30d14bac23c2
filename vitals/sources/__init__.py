"""Storage layer: schema definitions, raw feeds, landed files, CSV I/O and the table store."""
