"""Readers and writers for landed documents, tables, ledgers and queues."""
