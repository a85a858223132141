"""Column expressions shared by the operators. Every function returns a ``Column``."""
from velora.functions.time import daypart, DAYPARTS
from velora.functions.text import genre_tokens

__all__ = [
    "daypart",
    "DAYPARTS",
    "genre_tokens",
]
