"""File and database readers for the laboratory's operational tables, and writers for plain outputs."""
