"""Readers and writers: tables, the message archive, the topic and the warehouse."""
