"""Readers and writers: input tables, review folders, job outputs and merged stores."""
