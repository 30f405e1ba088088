"""The star schema: table definitions, validation rules, cleaning and load jobs."""
