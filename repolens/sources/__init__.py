"""Readers and writers: tables, landed API pages, ledgers, CSV and JSON Lines."""
