"""Derived records of a web archive.

Every response gives two records: a conversion with the page's plain text, and
metadata with its title, language and links. Both name the response they refer
to, and carry its target, date, headers and payload digest on.

Pages are searched in linear time: an end mark that is missing once is not
searched for again.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

_hidden = re.compile(r"<(?:!--|(script|style|noscript|template)\b)", re.I)
_hidden_ends = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")}
_breaks = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|title|blockquote|pre)\b[^>]*>", re.I)
_tags = re.compile(r"<[a-zA-Z/!?][^>]*>")
_described = re.compile(r"<(a|html|title)\b", re.I)
_title_end = re.compile(r"</title\s*>", re.I)
_link = re.compile(r"\bhref\s*=\s*", re.I)
_link_value = re.compile(r"""(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
_language = re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.I)

FIELDS = "record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, content_length long, block_digest string, payload_digest string, source_headers string, block string"
NAMES = [field.split()[0] for field in FIELDS.split(", ")]


def _visible(page: str) -> str:
    """The page with a space for each comment and for each script, style or template with its content."""
    parts, free, missing = [], 0, set()
    opening = _hidden.search(page)
    while opening:
        name, end = (opening[1] or "").lower(), -1
        if name not in missing:
            if not name:
                end = page.find("-->", opening.end()) + 3
            elif (inside := page.find(">", opening.end())) >= 0 and (closing := _hidden_ends[name].search(page, inside + 1)):
                end = closing.end()
        if end > opening.end():
            parts += [page[free : opening.start()], " "]
            free = end
        else:
            missing.add(name)
        opening = _hidden.search(page, max(free, opening.end()))
    return "".join([*parts, page[free:]])


def _replace_tags(tags: re.Pattern, by: str, page: str) -> str:
    """``page`` with ``by`` for each tag; what follows the last ">" can't be one."""
    last = page.rfind(">") + 1
    return tags.sub(by, page[:last]) + page[last:]


def plain_text(page: str) -> str:
    """A page's visible text: a line for each block of the page, without empty lines."""
    text = html.unescape(_replace_tags(_tags, "", _replace_tags(_breaks, "\n", _visible(page))))
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def digest(data: bytes) -> str:
    """A labelled SHA-1 in base 32, as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_metadata(page: str, target: str | None) -> str:
    """Lines of ``name: value`` with the title, the language and each distinct link, made absolute."""
    title = language = None
    links, last, at = {}, page.rfind(">"), 0
    while (tag := _described.search(page, at)) and tag.end() <= last:
        name, at = tag[1].lower(), page.find(">", tag.end()) + 1
        if name == "title" and title is None:
            end = _title_end.search(page, at)
            title = " ".join(html.unescape(page[at : end.start()]).split()) if end else ""
        elif name == "html" and language is None and (found := _language.search(page, tag.end(), at)):
            language = found[1]
        elif name == "a" and (found := _link.search(page, tag.end(), at)) and (value := _link_value.match(page, found.end())):
            links[html.unescape(value[value.lastindex]).strip()] = None
    fields = [(name, value) for name, value in (("title", title), ("language", language)) if value]
    for link in links:
        try:
            fields.append(("outlink", urljoin(target or "", link)))
        except ValueError:  # not an address
            fields.append(("outlink", link))
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def derive_records(responses: DataFrame, target_col: str = "url", payload_col: str = "html", id_col: str | None = None, date_col: str | None = None, headers_col: str | None = None) -> DataFrame:
    """Two rows for each response: its conversion and its metadata record.

    ``refers_to`` is the response's record id. Without ``id_col``, or where it is
    null, that id is made from the target and payload, so it's the same in every
    run. Ids of the new records follow from it. ``date``, ``payload_digest`` and
    ``source_headers`` (the text in ``headers_col``) are the source's. A null payload counts as empty, and a null target stays
    null. Repeated rows give repeated records. The columns of ``responses`` come
    first, except the payload and those that a record's fields replace.
    """
    passed = [c for c in responses.columns if c not in {payload_col, *NAMES}]
    names = responses.columns

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                column = {name: batch.column(names.index(name)).to_pylist() for name in {target_col, payload_col, id_col, date_col, headers_col} - {None}}
                rows = []
                for at in range(batch.num_rows):
                    page, target = column[payload_col][at] or "", column[target_col][at]
                    payload = digest(page.encode())
                    source = column[id_col][at] if id_col else None
                    source = source or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{target} {payload}')}>"
                    date = column[date_col][at] if date_col else None
                    headers = column[headers_col][at] if headers_col else None
                    for kind, content, block in (
                        ("conversion", "text/plain", plain_text(page)),
                        ("metadata", "application/warc-fields", page_metadata(page, target)),
                    ):
                        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
                        data = block.encode()
                        rows.append((kind, own, source, target, None if date is None else str(date), content, len(data), digest(data), payload, headers, block))
                twice = batch.select(passed).take(pa.array([i // 2 for i in range(len(rows))], pa.int64()))
                fields = [pa.array(values, pa.int64() if name == "content_length" else pa.string()) for name, values in zip(NAMES, zip(*rows, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays([*twice.columns, *fields], names=[*passed, *NAMES])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in responses.schema if f.name in passed)
    return responses.mapInArrow(derive, schema + FIELDS)


def record_header(row) -> str:
    """The header lines of a derived record, ready to be written to an archive before its block.

    The source's own headers follow as ``WARC-Source-<name>``.
    """
    named = [
        ("WARC-Type", row.record_type),
        ("WARC-Record-ID", row.record_id),
        ("WARC-Refers-To", row.refers_to),
        ("WARC-Target-URI", row.target_uri),
        ("WARC-Date", row.date),
        ("WARC-Block-Digest", row.block_digest),
        ("Content-Type", row.content_type),
        ("Content-Length", row.content_length),
    ]
    for line in (row.source_headers or "").splitlines():
        name, colon, value = line.partition(":")
        if colon and name.strip():
            named.append((f"WARC-Source-{name.strip()}", value.strip()))
    return "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in named if value is not None) + "\r\n"
