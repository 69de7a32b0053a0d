"""Readers and writers: warehouse extracts, landed feed payloads, HTTP fetch, snapshot tables."""
