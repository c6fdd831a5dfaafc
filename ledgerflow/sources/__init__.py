"""Readers and writers: the ledger table, request logs and JSON documents."""
