"""Readers and writers for raw tables, downloaded files, scraped pages, the store and JDBC."""
