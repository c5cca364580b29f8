"""Column-level functions: tag parsing, HTML stripping, exact rounding."""

from forumspark.functions.html import strip_html
from forumspark.functions.rounding import round_half_even
from forumspark.functions.tags import parse_tags

__all__ = ["strip_html", "round_half_even", "parse_tags"]
