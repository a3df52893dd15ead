"""Data quality checks for source data, the cleaning step and the star schema."""
