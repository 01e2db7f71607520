"""Readers and writers: tables, uploaded CSV lines, message topics, alert stores."""
