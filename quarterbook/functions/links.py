"""Anchor extraction and URL resolution for HTML directory listings."""

import html
import json
from html.entities import html5

# Possessive quantifiers let Java match long pages without recursion or backtracking.
_QUOTED_VALUE = r'"[^"]*+"|\x27[^\x27]*+\x27'
_TAG_REST = rf"(?:[^>=]++|=\s*+(?:{_QUOTED_VALUE}|[^\s>]*+))*+"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = r"<script(?=[\s/>]).*?(?:</script(?=[\s/>])|\z)"
_MARKUP = rf"(?is){_COMMENT}|{_SCRIPT}|<a(?=[\s/])({_TAG_REST})>|<[a-z]{_TAG_REST}"

_HREF_NAME = r"href(?![^\s/=])"
_OTHER_ATTRIBUTE = (
    rf"(?!{_HREF_NAME})[^\s/][^\s/=]*+(?:\s*+=\s*+(?:{_QUOTED_VALUE}|\S*+))?+"
)
_HREF_PREFIX = rf"(?i)^(?:[\s/]++|{_OTHER_ATTRIBUTE})*+{_HREF_NAME}"
_HREF_VALUE = rf'{_HREF_PREFIX}\s*+=\s*+["\x27]?+((?<=")[^"]*+|(?<=\x27)[^\x27]*+|\S*+)'

_NAMED_ENTITIES_JSON = json.dumps(html5, separators=(",", ":")).replace("'", "\\u0027")
# In an attribute, an entity name without a semicolon is not decoded if followed by ``=``, as in ``?a=1&copy=2``.
_CHARACTER_REFERENCE = "^&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++(?:;|(?!=)))"
# HTML decodes numeric references 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARACTERS = "".join(
    f"\\u{ord(html.unescape(f'&#{code};')):04x}" for code in range(128, 160)
)

# URL components per RFC 3986, appendix B. Each includes its delimiter, so an empty string means it is absent.
_URL_PARTS = ("scheme", "authority", "path", "query", "fragment")
_URL = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def extract_anchors(page: str) -> str:
    """Extract the attribute text of each ``<a>`` with an ``href``, in page order, skipping comments and scripts."""
    return f"filter(regexp_extract_all({page}, r'{_MARKUP}', 1), tag -> tag != '' AND tag RLIKE r'{_HREF_PREFIX}')"


def extract_href(anchor: str) -> str:
    """Extract the first ``href`` value, without quotes, from an anchor returned by ``extract_anchors``."""
    return f"regexp_extract({anchor}, r'{_HREF_VALUE}', 1)"


def unescape_html(text: str) -> str:
    """Decode HTML5 character references in an attribute value in one pass, leaving unknown entities unchanged."""
    code_point = """coalesce(
        try_cast(regexp_extract(name, '^#([0-9]+)', 1) AS int),
        try_cast(conv(nullif(regexp_extract(name, '^#[xX]0*([0-9a-fA-F]{1,6});?$', 1), ''), 16, 10) AS int))"""
    numeric_entity = rf"""transform(array({code_point}), code -> CASE
        WHEN code BETWEEN 128 AND 159 THEN substr('{_WINDOWS_1252_CHARACTERS}', code - 127, 1)
        WHEN code BETWEEN 1 AND 55295 OR code BETWEEN 57344 AND 1114111
            THEN decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32')
        ELSE '\ufffd' END)[0]"""
    named_entity = f"from_json(r'{_NAMED_ENTITIES_JSON}', 'map<string,string>')[name]"
    character = f"IF(startswith(name, '#'), {numeric_entity}, {named_entity})"
    decoded = f"""transform(array(regexp_extract(piece, '{_CHARACTER_REFERENCE}', 1)), name ->
        coalesce({character} || substr(piece, length(name) + 2), piece))[0]"""
    return f"IF(contains({text}, '&'), array_join(transform(split({text}, '(?=&)'), piece -> {decoded}), ''), {text})"


def parse_url_parts(url: str, prefix: str) -> dict[str, str]:
    """Parse a URL into the columns ``<prefix>_scheme``, ``_authority``, ``_path``, ``_query`` and ``_fragment``."""
    groups = enumerate(_URL_PARTS, 1)
    return {
        f"{prefix}_{part}": f"regexp_extract({url}, r'{_URL}', {group})"
        for group, part in groups
    }


def merge_paths(base: str, link: str) -> str:
    """Merge a link's path with the base URL's path. Both arguments are ``parse_url_parts`` column prefixes."""
    return rf"""CASE WHEN {link}_scheme != '' OR {link}_authority != '' OR startswith({link}_path, '/') THEN {link}_path
                     WHEN {link}_path = '' THEN {base}_path
                     WHEN {base}_path = '' AND {base}_authority != '' THEN '/' || {link}_path
                     ELSE regexp_extract({base}_path, '(?s)^.*/', 0) || {link}_path END"""


def _remove_dot_segments(path: str) -> str:
    segments = rf"split(regexp_replace({path}, r'(?<![^/])\.\.?\z', '$0/'), '/')"
    resolved_segments = f"""aggregate({segments}, cast(array() AS array<string>), (kept, segment) ->
        CASE WHEN segment = '.' OR (segment = '..' AND kept = array('')) THEN kept
             WHEN segment = '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
             ELSE concat(kept, array(segment)) END)"""
    return f"IF(contains({path}, '/.') OR startswith({path}, '.'), array_join({resolved_segments}, '/'), {path})"


def resolve_url(base: str, link: str, merged_path: str) -> str:
    """Resolve a link to an absolute URL per RFC 3986, section 5.2.

    ``base`` and ``link`` are ``parse_url_parts`` column prefixes, and ``merged_path`` comes from ``merge_paths``.
    """
    return f"""concat(
        IF({link}_scheme = '', {base}_scheme, {link}_scheme),
        IF({link}_scheme || {link}_authority = '', {base}_authority, {link}_authority),
        IF({link}_path = '', {merged_path}, {_remove_dot_segments(merged_path)}),
        IF({link}_scheme || {link}_authority || {link}_path || {link}_query = '', {base}_query, {link}_query),
        {link}_fragment)"""
