"""Readers and writers: input tables, raw files, live servers, stores and reports."""
