"""Reading landed tables, landing delivery files and writing results."""
