"""Readers for the feed, landing files, legacy exports and offset commits."""
