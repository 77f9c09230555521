"""String expressions for tickers, titles and URLs."""

# Spark's url_encode uses HTML form encoding. These replacements convert it to query string percent-encoding.
_FORM_ENCODING_REPLACEMENTS = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def search_term(ticker: str) -> str:
    """Return the news search term: the part of the ticker before the first dot."""
    return f"substring_index({ticker}, '.', 1)"


def percent_encode(text: str) -> str:
    """Percent-encode text for use in a URL query string."""
    encoded = f"url_encode({text})"
    for form_encoded, replacement in _FORM_ENCODING_REPLACEMENTS.items():
        encoded = f"replace({encoded}, '{form_encoded}', '{replacement}')"
    return encoded


def parse_ticker_list(tickers: str) -> str:
    """Split a comma-separated list into distinct non-empty tickers, untrimmed and sorted by code point."""
    return f"sort_array(array_distinct(array_remove(split({tickers}, ','), '')))"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return rf"btrim({text}, ' \t\n\r\u000B\u000C')"


def tokens(text: str) -> str:
    """Tokenize on ASCII whitespace and strip surrounding ASCII punctuation. Null input yields an empty array."""
    return rf"regexp_extract_all(coalesce({text}, ''), r'[^\s\p{{Punct}}](?:\S*[^\s\p{{Punct}}])?', 0)"


def is_uppercase(token: str) -> str:
    """Check whether the token contains at least one letter in A-Z and none in a-z."""
    return rf"({token} RLIKE r'^[^a-zA-Z]*+[A-Z][^a-z]*+\z')"
