"""A plain-Python, one-run-at-a-time model of the feed ingest, used only by the tests.

It reads payload rows (dicts) and applies every run sequentially, exactly as a
single-process ingest would, so the set-based Spark plans can be checked
against it on whole test tables.
"""

from __future__ import annotations

import json

MAX_KEY = 2147483647


class DuplicateKey(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def decode(text):
    return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)


def payload_error(row):
    if row["http_status"] != 200 or row["payload"] is None:
        return "fetch_failed", None
    try:
        doc = decode(row["payload"])
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, list):
        return "not_a_list", None
    return None, doc


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def element_errors(e):
    if not isinstance(e, dict):
        return ["not_object"]
    out = []
    for name, kind in (("id", "int"), ("userId", "int"), ("title", "str"), ("body", "str")):
        if name not in e:
            out.append(f"missing_{name}")
        elif e[name] is None:
            out.append(f"null_{name}")
        elif kind == "int":
            if not is_int(e[name]):
                out.append(f"type_{name}")
            elif not 1 <= e[name] <= MAX_KEY:
                out.append(f"range_{name}")
        elif not isinstance(e[name], str):
            out.append(f"type_{name}")
    return sorted(out)


def distinct_runs(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["payload_id"], r)
    return sorted(seen.values(), key=lambda r: (r["fetched_at"], r["payload_id"]))


def run_verdict(row, allow_repeats=False):
    err, doc = payload_error(row)
    if err:
        return False, doc
    if any(element_errors(e) for e in doc):
        return False, doc
    ids = [e["id"] for e in doc]
    if not allow_repeats and len(ids) != len(set(ids)):
        return False, doc
    return True, doc


def replay_changed(rows):
    """Final posts (id -> dict), audit rows and change feed of the change-detecting ingest."""
    posts, audit, changes = {}, [], []
    for n, row in enumerate(distinct_runs(rows), start=1):
        good, doc = run_verdict(row)
        fetched = len(doc) if isinstance(doc, list) else 0
        ins = upd = 0
        ts = row["fetched_at"]
        if good:
            for e in doc:
                pid = e["id"]
                if pid not in posts:
                    posts[pid] = dict(id=pid, user_id=e["userId"], title=e["title"], body=e["body"],
                                      ingested_at=ts, updated_at=None, is_deleted=False)
                    ins += 1
                    changes.append((row["payload_id"], ts, pid, "insert", e["userId"], e["title"], e["body"]))
                elif posts[pid]["title"] != e["title"] or posts[pid]["body"] != e["body"]:
                    posts[pid].update(user_id=e["userId"], title=e["title"], body=e["body"], updated_at=ts)
                    upd += 1
                    changes.append((row["payload_id"], ts, pid, "update", e["userId"], e["title"], e["body"]))
        audit.append(dict(id=n, run_at=ts, records_fetched=fetched, records_inserted=ins if good else 0,
                          records_updated=upd if good else 0, status="success" if good else "failed"))
    return posts, audit, changes


def replay_overwrite(rows):
    """Final posts of the unconditional ingest: id -> (user_id, title, body, first run ts)."""
    posts = {}
    for row in distinct_runs(rows):
        good, doc = run_verdict(row, allow_repeats=True)
        if not good:
            continue
        for e in doc:
            first = posts[e["id"]][3] if e["id"] in posts else row["fetched_at"]
            posts[e["id"]] = (e["userId"], e["title"], e["body"], first)
    return posts


def soft_delete(rows):
    """id -> (home_url, is_deleted, deleted_at)."""
    runs = [(r, doc) for r in distinct_runs(rows) for good, doc in [run_verdict(r)] if good]
    last = {}
    for r, doc in runs:
        for e in doc:
            last[e["id"]] = r
    out = {}
    for pid, r in last.items():
        later = [x for x, doc in runs if x["source_url"] == r["source_url"]
                 and (x["fetched_at"], x["payload_id"]) > (r["fetched_at"], r["payload_id"])]
        out[pid] = (r["source_url"], bool(later), later[0]["fetched_at"] if later else None)
    return out


def poll_health(rows):
    """source_url -> (polls, failed_fetches, bad_payloads, good_polls, last_good_at)."""
    out = {}
    for r in distinct_runs(rows):
        polls, failed, bad, good, last = out.get(r["source_url"], (0, 0, 0, 0, None))
        err, _ = payload_error(r)
        ok, _ = run_verdict(r)
        polls += 1
        if err == "fetch_failed":
            failed += 1
        elif ok:
            good += 1
            last = r["fetched_at"] if last is None else max(last, r["fetched_at"])
        else:
            bad += 1
        out[r["source_url"]] = (polls, failed, bad, good, last)
    return out
