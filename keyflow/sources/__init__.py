"""Readers for landed tables, line feeds, text files and JDBC dimensions."""
