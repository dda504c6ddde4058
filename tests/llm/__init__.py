"""Tests of the corpus operations."""
