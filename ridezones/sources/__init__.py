"""Readers and writers: tables, ride CSV exports, message topics, models."""
