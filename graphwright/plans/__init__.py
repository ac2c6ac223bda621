"""End-to-end jobs over a folder of line tables, and their command line."""
