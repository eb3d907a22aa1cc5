"""Review record processing: parsing, validation, deduplication, history and distinct counts."""
