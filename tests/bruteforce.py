"""A plain-Python statement of the ingest rules, used to check the Spark jobs.

It reads each landed page with ``json``, applies the record rules one record at a
time, decodes entities with ``html.unescape`` and tags by substring search.
"""

from __future__ import annotations

import datetime as dt
import html
import json
import re

TEXT = ["status", "leadFunder", "grantCategory", "leadOrganisationDepartment", "abstractText", "techAbstractText",
        "potentialImpact", "href"]
INTS = ["created", "start", "end"]
FIELDS = [("abstractText", "abstract"), ("techAbstractText", "tech"), ("potentialImpact", "impact")]


def _last_wins(pairs):
    return dict(pairs)


def load(body: str):
    try:
        return json.loads(body, object_pairs_hook=_last_wins)
    except ValueError:
        return None


def as_int(v, allow_bool=True):
    if isinstance(v, bool):
        return int(v) if allow_bool else None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        n = int(v.strip())
        return n if -(2**63) <= n < 2**63 else None
    return None


def valid_envelope(doc) -> bool:
    if not isinstance(doc, dict):
        return False
    for k in ["page", "size", "totalPages", "totalSize"]:
        if doc.get(k) is None or as_int(doc[k], allow_bool=False) is None:
            return False
    return "project" not in doc or isinstance(doc["project"], list)


def falsy(v) -> bool:
    return not v


def valid_record(r) -> bool:
    if not isinstance(r, dict):
        return False
    if not isinstance(r.get("id"), str) or not isinstance(r.get("title"), str):
        return False
    for k in TEXT:
        if r.get(k) is not None and not isinstance(r[k], str):
            return False
    for k in INTS:
        if r.get(k) is not None and as_int(r[k]) is None:
            return False
    if (r.get("start") is None or r.get("end") is None) and not falsy(r.get("links")):
        links = r["links"]
        if not isinstance(links, dict):
            return False
        if "link" in links and not (isinstance(links["link"], list) and all(isinstance(x, dict) for x in links["link"])):
            return False
    return True


def fund(r, key):
    if r.get(key) is not None:
        return as_int(r[key])
    links = r.get("links")
    if isinstance(links, dict) and isinstance(links.get("link"), list):
        for link in links["link"]:
            if isinstance(link, dict) and link.get("rel") == "FUND":
                v = link.get(key)
                return None if v is None else as_int(v)
    return None


def to_date(ms):
    if ms is None or not (-62135596800000 <= ms < 253402300800000):
        return None
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86400000)


def tag_rows(pages, taxonomy, funder, prefix):
    """``pages``: iterable of (cache, page_num, body); ``taxonomy``: (keyword, category)."""
    out = []
    for _cache, _n, body in pages:
        doc = load(body)
        if not valid_envelope(doc):
            continue
        for r in doc.get("project", []):
            if not valid_record(r) or (funder is not None and r.get("leadFunder") != funder):
                continue
            dec = {k: html.unescape(r[k]) if isinstance(r.get(k), str) else r.get(k) for k in ["title"] + [f for f, _ in FIELDS]}
            low = {f: (dec[f] or "").lower() if dec[f] is not None else None for f, _ in FIELDS}
            text = " ".join(dec[f] for f, _ in FIELDS if dec[f]).lower()
            for kw, cat in taxonomy:
                if kw in text:
                    found = ", ".join(f for f, _ in FIELDS if low[f] is not None and kw in low[f])
                    out.append((r["id"], dec["title"], r.get("status"), r.get("leadFunder"), r.get("grantCategory"),
                                to_date(fund(r, "start")), to_date(fund(r, "end")), cat, kw, found, prefix + r["id"]))
    return out
