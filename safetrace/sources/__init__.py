"""Readers and writers: named tables, raw flat archives, corpora, vector stores."""
