"""Readers and writers for tables, file collections, CSV, images and job outputs."""
