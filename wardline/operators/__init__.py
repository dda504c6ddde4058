"""Relational building blocks: global ordering, keyed sequences, integrity, mutation, audit."""
