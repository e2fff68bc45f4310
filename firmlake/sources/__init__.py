"""Readers for the lake's tables, publication pages, ZIP archives and directory trees."""
