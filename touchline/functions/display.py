"""Display formatting for numbers and names. Measures stay numeric and nullable until formatted here."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName, to_column

# HTML special characters. The ampersand must be escaped first because the other entities contain one.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format a number to ``decimals`` decimal places, rounding its exact value half to even."""
    return F.replace(F.format_number(value, decimals), F.lit(","))


def percent(ratio: ColumnOrName) -> Column:
    """Format a ratio as a whole percentage, such as ``53%``."""
    return F.concat(format_fixed_point(to_column(ratio) * 100, 0), F.lit("%"))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer (ties to even), then scale back."""
    return F.rint(to_column(value) * 10**decimals) / 10**decimals


def format_or_placeholder(value: ColumnOrName, placeholder: str = "-") -> Column:
    """Cast a value to a string, replacing null with a placeholder."""
    return F.coalesce(to_column(value).cast("string"), F.lit(placeholder))


def movement_arrow(position: ColumnOrName, previous_position: ColumnOrName) -> Column:
    """Return ``▲`` if a team moved up, ``▼`` if it moved down, otherwise ``=``."""
    places_gained = to_column(previous_position) - to_column(position)
    return F.when(places_gained > 0, "▲").when(places_gained < 0, "▼").otherwise("=")


def fixture_label(opponent: ColumnOrName, venue: ColumnOrName) -> Column:
    """Format a fixture as the opponent followed by the team's own venue, such as ``Ash (H)``."""
    return F.concat(to_column(opponent), F.lit(" ("), to_column(venue), F.lit(")"))


def logo_tag(url: ColumnOrName) -> Column:
    """Build the HTML image tag for a logo; null if the URL is null."""
    return F.concat(
        F.lit('<img src="'), to_column(url), F.lit('" height="30" alt="logo">')
    )


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape_html(text: ColumnOrName) -> Column:
    """Reverse the escaping applied by `escape_html`."""
    for character, entity in reversed(HTML_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
