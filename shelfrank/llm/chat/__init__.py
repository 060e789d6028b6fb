"""Convert chat data in various layouts to training text with a loss mask, using only Spark SQL expressions.

`layouts` detects each record's layout from its schema fingerprint and normalizes it to canonical turns. `template`
renders those turns as text.
"""

from shelfrank.llm.chat.formatting import format_chats, gather_turns
from shelfrank.llm.chat.layouts import LAYOUTS, Layout, Messages, Turn
from shelfrank.llm.chat.template import Template

__all__ = [
    "LAYOUTS",
    "Layout",
    "Messages",
    "Template",
    "Turn",
    "format_chats",
    "gather_turns",
]
