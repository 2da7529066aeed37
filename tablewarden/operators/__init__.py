"""Operators over any DataFrame: row rules, key rules, validation, changes and relationship reads."""
