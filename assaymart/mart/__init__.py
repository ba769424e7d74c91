"""The data mart: table definitions, the load log and the steps that populate each table."""
