"""Links in raw HTML, as absolute URLs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_URL = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.DOTALL)
_WEB = re.compile(r"https?:", re.IGNORECASE)

_SPACE = "\t\n\f\r "
#: A comment, something that is read as one, or the beginning of a tag.
_MARKUP = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^A-Za-z])[^>]*|<(/?[A-Za-z][^{_SPACE}/>]*)", re.DOTALL)
_ATTRIBUTE = re.compile(
    rf"""[{_SPACE}/]*([^{_SPACE}/>][^{_SPACE}/>=]*)"""
    rf"""(?:[{_SPACE}]*=[{_SPACE}]*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^{_SPACE}>]*)))?"""
)
_TAG_END = re.compile(rf"[{_SPACE}/]*>")
#: Elements whose content is text, whatever it looks like.
_TEXT_ONLY = ("script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes")
_TEXT_END = {name: re.compile(rf"</{name}(?=[{_SPACE}/>])", re.IGNORECASE) for name in _TEXT_ONLY}
#: In attributes, a name without a semicolon is no reference if '=' or a letter follows.
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z0-9]+)(?:;|(?!=)(?![A-Za-z0-9])))")


def _decoded(value: str) -> str:
    return _REFERENCE.sub(lambda m: unescape(m[0]) if m[1] is None or m[0][1:] in html5 else m[0], value)


def start_tags(html: str) -> Iterator[tuple[str, dict[str, str]]]:
    """Name and attributes of every start tag. Of repeated attributes the first counts."""
    at = 0
    while found := _MARKUP.search(html, at):
        at = found.end()
        if found[1] is None:
            continue
        name, attributes = found[1].lower(), {}
        while part := _ATTRIBUTE.match(html, at):
            at = part.end()
            attributes.setdefault(part[1].lower(), _decoded(part[2] or part[3] or part[4] or ""))
        end = _TAG_END.match(html, at)
        if end is None:
            return  # the text ends within the tag
        at = end.end()
        if name.startswith("/"):
            continue
        yield name, attributes
        if name == "plaintext":
            return
        if name in _TEXT_END:
            closing = _TEXT_END[name].search(html, at)
            if closing is None:
                return
            at = closing.start()


def _without_dots(path: str) -> str:
    out = []
    parts = path.split("/")
    for part in parts:
        if part == "..":
            out = out[:-1] if len(out) > 1 else [""] * len(out)
        elif part != ".":
            out.append(part)
    if parts[-1] in (".", ".."):
        out.append("")
    return "/".join(out)


def resolve(base: str, reference: str) -> str:
    """The absolute URL of ``reference`` on a page at ``base``, without a fragment (RFC 3986, section 5.2)."""
    scheme, host, path, query = _URL.match(reference).groups()
    if scheme is None:
        scheme, base_host, base_path, base_query = _URL.match(base).groups()
        if host is None:
            host = base_host
            if not path:
                path, query = base_path, base_query if query is None else query
            elif not path.startswith("/"):
                folder = "/" if host is not None and not base_path else base_path[: base_path.rfind("/") + 1]
                path = _without_dots(folder + path)
            else:
                path = _without_dots(path)
        else:
            path = _without_dots(path)
    else:
        path = _without_dots(path)
    start = ("" if scheme is None else scheme + ":") + ("" if host is None else "//" + host)
    return start + path + ("" if query is None else "?" + query)


def link_targets(url: str, html: str) -> list[str]:
    """Distinct http and https URLs that the page at ``url`` links to."""
    base, hrefs = None, []
    for name, attributes in start_tags(html):
        if "href" in attributes and name == "a":
            hrefs.append(attributes["href"].strip(_SPACE))
        elif "href" in attributes and name == "base" and base is None:
            base = resolve(url, attributes["href"].strip(_SPACE))
    found = dict.fromkeys(resolve(base or url, href) for href in hrefs)
    return [target for target in found if _WEB.match(target)]


def html_links(pages: DataFrame) -> DataFrame:
    """source and targets of every row of ``pages`` (url, html).

    Rows without a url are left out; null html has no targets. URLs lose '#' and what follows.
    """

    @F.arrow_udf("array<string>")
    def targets(urls: pa.Array, texts: pa.Array) -> pa.Array:
        found = [link_targets(u.as_py(), t.as_py() or "") for u, t in zip(urls, texts)]
        return pa.array(found, pa.list_(pa.string()))

    rows = pages.where("url is not null")
    return rows.select(F.substring_index("url", "#", 1).alias("source"), targets("url", "html").alias("targets"))
