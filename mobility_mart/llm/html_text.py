"""Column expressions that extract the visible text and the host of a web page."""

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements whose content is not rendered, and those that introduce a line break.
_HIDDEN_TAGS = "script|style|title|template|noscript"
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|button|caption|dd|div|dl|dt|figcaption|figure|footer|form"
    "|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul"
)
# An unclosed comment or hidden element matches to the end of input, so nothing is scanned twice.
_LINE_BREAK_PATTERN = rf"(?is)<(?:!--.*?(?:-->|\z)|({_HIDDEN_TAGS})\b.*?(?:</\1\s*>|\z)|/?(?:{_BLOCK_TAGS})\b[^<>]*+>)"
_INLINE_TAG_PATTERN = r"<[/!?A-Za-z][^<>]*+>"
_HOST_PATTERN = (
    r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*[^/?#:\s.])"
)
_NAMED_ENTITIES = {"amp": ord("&"), "apos": ord("'"), **name2codepoint}


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host without user info or port, or null if the URL has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Return the visible text with line breaks at block tags. Unknown entities are left as is."""
    text = F.regexp_replace(
        F.regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _INLINE_TAG_PATTERN, ""
    )
    segments = F.transform(
        F.split(text, "&"),
        lambda segment, position: F.when(position == 0, segment).otherwise(
            _decode_entity(segment)
        ),
    )
    return F.array_join(segments, "")


def _decode_entity(segment: Column) -> Column:
    name = F.regexp_extract(F.left(segment, F.lit(12)), r"^(#?\w+);", 1)
    entries = ", ".join(
        f"'{entity}', {codepoint}" for entity, codepoint in _NAMED_ENTITIES.items()
    )
    codepoint = (
        F.when(name.rlike("^#[0-9]{1,7}$"), F.substring(name, 2, 7).cast("int"))
        .when(
            name.rlike("(?i)^#x[0-9a-f]{1,6}$"), F.conv(F.substring(name, 3, 6), 16, 10)
        )
        .otherwise(F.try_element_at(F.expr(f"map({entries})"), name))
    )

    def replace_entity(codepoint: Column) -> Column:
        is_valid = codepoint.between(1, 0x10FFFF) & ~codepoint.between(0xD800, 0xDFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(codepoint), 8, "0")), "UTF-32")
        suffix = F.substr(segment, F.instr(segment, ";") + 1)
        unchanged = F.concat(F.lit("&"), segment)
        return F.when(is_valid, F.concat(character, suffix)).otherwise(unchanged)

    # Transform a single-element array so the code point is evaluated once, not at every use.
    return F.transform(F.array(codepoint.cast("int")), replace_entity)[0]
