"""Operators that turn raw text into training data for language models. Nothing else in Frostline imports them."""
