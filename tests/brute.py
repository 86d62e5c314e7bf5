"""Plain-Python statements of the landing rules, used to check the Spark jobs.

They walk the landed rows one by one with the standard json module, the way a
reader of the rules would apply them by hand; they are slow and only meant
for the small test tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$")
REPO_KEYS = ["id", "name", "full_name", "html_url", "stargazers_count", "forks_count",
             "open_issues_count", "default_branch", "created_at", "updated_at"]


def parse_instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    if len(t) == 16:
        t += ":00"
    dt = datetime.fromisoformat(t)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def load(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def has_value(d, k):
    return isinstance(d, dict) and d.get(k) is not None


def body_ok(endpoint, body):
    d = load(body)
    if endpoint == "repository":
        return isinstance(d, dict) and all(k in d for k in REPO_KEYS) and all(
            d.get(k) is not None for k in ("id", "name", "full_name"))
    if endpoint == "languages":
        return isinstance(d, dict) and all(v is None or (isinstance(v, int) and not isinstance(v, bool))
                                           for v in d.values())
    if not isinstance(d, list):
        return False
    for e in d:
        if endpoint == "contributors":
            if isinstance(e, dict) and e.get("type") == "Anonymous":
                continue
            if not (has_value(e, "id") and has_value(e, "login")):
                return False
        else:
            if not (has_value(e, "sha") and has_value(e, "commit")):
                return False
            au = e["commit"].get("author") if isinstance(e["commit"], dict) else None
            if isinstance(au, dict) and au.get("date") is not None and parse_instant(au["date"]) is None:
                return False
    return True


def judge(rows):
    """rows: distinct dicts of the landed table. Returns list of (row, info) for latest responses."""
    pages = defaultdict(list)
    for r in rows:
        pages[(r["run_id"], r["endpoint"], r["page"])].append(r)
    current = {}
    for key, rs in pages.items():
        latest = max(r["fetched_at"] for r in rs)
        tops = [r for r in rs if r["fetched_at"] == latest]
        for r in tops:
            ok = r["status"] == 200 and body_ok(r["endpoint"], r["body"])
            malformed = r["status"] == 200 and not ok
            n = None
            if r["endpoint"] in ("contributors", "commits") and r["status"] == 200 and not malformed:
                n = len(load(r["body"]))
            info = dict(failed=(not ok) or len(tops) > 1, malformed=malformed, elements=n,
                        empty=(n == 0))
            current.setdefault(key, []).append((r, info))
    runs = defaultdict(lambda: defaultdict(dict))
    for (run, ep, page), lst in current.items():
        runs[run][ep][page] = lst
    out = []
    for run, eps in runs.items():
        decided = {}
        for ep, by_page in eps.items():
            for page, lst in by_page.items():
                for r, info in lst:
                    if ep in ("repository", "languages"):
                        info["accepted"] = page == 1 and not info["failed"]
                        info["ends"] = False
                    else:
                        ok_prefix = all(q in by_page and len(by_page[q]) == 1 for q in range(1, page))
                        prev_ok = ok_prefix and all(
                            not by_page[q][0][1]["failed"] and not by_page[q][0][1]["empty"]
                            and by_page[q][0][1]["elements"] >= 100 for q in range(1, page))
                        single = len(lst) == 1
                        info["accepted"] = prev_ok and single and not info["failed"] and not info["empty"]
                        info["ends"] = prev_ok and single and info["empty"] and not info["failed"]
                    decided.setdefault(ep, []).append((r, info))
        repo_ok = any(i["accepted"] for r, i in decided.get("repository", []))
        repo_id = None
        for r, i in decided.get("repository", []):
            if i["accepted"]:
                repo_id = load(r["body"])["id"]
        for ep, lst in decided.items():
            for r, info in lst:
                info["run_ok"] = repo_ok
                info["run_repo_id"] = repo_id
                out.append((r, info))
    return out


def accepted(rows):
    return [(r, i) for r, i in judge(rows) if i["accepted"] and i["run_ok"]]


def quarantine(rows):
    res = []
    for r, i in judge(rows):
        if (i["accepted"] and i["run_ok"]) or i["ends"]:
            continue
        if not i["run_ok"]:
            reason = "run_dropped"
        elif r["status"] == 403:
            reason = "rate_limited"
        elif r["status"] != 200:
            reason = "http_status"
        elif i["malformed"]:
            reason = "malformed"
        else:
            reason = "after_stop"
        res.append((r["run_id"], r["endpoint"], r["page"], r["status"], r["fetched_at"], reason))
    return res


def parsed_commits(rows):
    out = []
    for r, i in accepted(rows):
        if r["endpoint"] != "commits":
            continue
        for pos, e in enumerate(load(r["body"])):
            author = e.get("author")
            login = author.get("login") if isinstance(author, dict) else None
            ca = e["commit"].get("author")
            msg = e["commit"]["message"] if "message" in e["commit"] else ""
            out.append(dict(
                run_id=r["run_id"], repo_id=i["run_repo_id"], page=r["page"], pos=pos, sha=e["sha"],
                author_login=login if login not in (None, "") else None,
                author_name=ca.get("name") if isinstance(ca, dict) else None,
                author_email=ca.get("email") if isinstance(ca, dict) else None,
                message=msg,
                committed_at=parse_instant(ca.get("date")) if isinstance(ca, dict) else None,
            ))
    return out


def parsed_contributors(rows):
    out = []
    for r, i in accepted(rows):
        if r["endpoint"] != "contributors":
            continue
        for pos, e in enumerate(load(r["body"])):
            if e.get("type") == "Anonymous":
                continue
            out.append(dict(run_id=r["run_id"], page=r["page"], pos=pos, id=e["id"], login=e["login"],
                            avatar_url=e.get("avatar_url"), profile_url=e.get("html_url"),
                            type=e["type"] if "type" in e else "User"))
    return out


# ---------------------------------------------------------------- merges, by hand


def capped_commits(rows, max_commits=1000):
    out = []
    by_run = defaultdict(list)
    for c in parsed_commits(rows):
        by_run[c["run_id"]].append(c)
    for run, cs in by_run.items():
        out.extend(sorted(cs, key=lambda c: (c["page"], c["pos"]))[:max_commits])
    return out


def parsed_repositories(rows):
    out = []
    for r, i in accepted(rows):
        if r["endpoint"] == "repository":
            d = load(r["body"])
            out.append(dict(run_id=r["run_id"], id=d["id"], name=d["name"], full_name=d["full_name"],
                            description=d.get("description"), url=d["html_url"], stars=d["stargazers_count"],
                            forks=d["forks_count"], open_issues=d["open_issues_count"],
                            default_branch=d["default_branch"], created_at=parse_instant(d["created_at"]),
                            updated_at=parse_instant(d["updated_at"]), fetched_at=r["fetched_at"]))
    return out


def parsed_languages(rows):
    out = []
    for r, i in accepted(rows):
        if r["endpoint"] == "languages":
            for k, v in load(r["body"]).items():
                out.append(dict(run_id=r["run_id"], repo_id=i["run_repo_id"], language=k, bytes=v))
    return out


def merge_contributors(stored, parsed):
    table = {c["id"]: dict(c) for c in stored}
    for c in sorted(parsed, key=lambda c: (c["run_id"], c["page"], c["pos"])):
        if c["id"] in table:
            table[c["id"]].update(login=c["login"], avatar_url=c["avatar_url"], profile_url=c["profile_url"])
        else:
            table[c["id"]] = dict(id=c["id"], login=c["login"], avatar_url=c["avatar_url"],
                                  profile_url=c["profile_url"], type=c["type"])
    return table


def resolve(capped, people):
    lookup = {}
    for c in people.values():
        if c["login"] is not None:
            lookup[c["login"]] = max(lookup.get(c["login"], c["id"]), c["id"])
    return [dict(c, contributor_id=lookup.get(c["author_login"]) if c["author_login"] is not None else None)
            for c in capped]


def new_commits(stored_shas, resolved_rows, run_ts):
    firsts = {}
    for c in sorted(resolved_rows, key=lambda c: (c["run_id"], c["page"], c["pos"])):
        firsts.setdefault(c["sha"], c)
    return {sha: dict(sha=sha, repo_id=c["repo_id"], contributor_id=c["contributor_id"],
                      author_name=c["author_name"], author_email=c["author_email"], message=c["message"],
                      committed_at=c["committed_at"], inserted_at=run_ts, run_id=c["run_id"])
            for sha, c in firsts.items() if sha not in stored_shas}


def merge_repositories(stored, parsed, run_ts_of):
    table = {r["id"]: dict(r) for r in stored}
    for p in sorted(parsed, key=lambda p: p["run_id"]):
        upd = dict(stars=p["stars"], forks=p["forks"], open_issues=p["open_issues"], updated_at=p["updated_at"],
                   last_synced_at=run_ts_of(p))
        if p["id"] in table:
            table[p["id"]].update(upd)
        else:
            table[p["id"]] = dict(id=p["id"], name=p["name"], full_name=p["full_name"],
                                  description=p["description"], url=p["url"],
                                  default_branch=p["default_branch"], created_at=p["created_at"], **upd)
    return table


def merge_languages(stored, parsed):
    table = {(r["repo_id"], r["language"]): dict(r) for r in stored}
    top = max([r["id"] for r in stored], default=0)
    fresh = set()
    for p in sorted(parsed, key=lambda p: p["run_id"]):
        key = (p["repo_id"], p["language"])
        if key in table:
            table[key]["bytes"] = p["bytes"]
        else:
            table[key] = dict(id=None, repo_id=key[0], language=key[1], bytes=p["bytes"])
            fresh.add(key)
    for key in sorted(fresh, key=lambda k: (k[0], k[1].encode("utf-8"))):
        top += 1
        table[key]["id"] = top
    return table


def refresh_summary(summary, people, stored_commits, inserted):
    table = {s["contributor_id"]: dict(s) for s in summary}
    touched = {c["contributor_id"] for c in inserted.values() if c["contributor_id"] is not None}
    touched &= set(people)
    counts = defaultdict(set)
    for c in list(stored_commits) + list(inserted.values()):
        if c["contributor_id"] in touched:
            counts[c["contributor_id"]].add(c["sha"])
    for cid in touched:
        if cid in table:
            table[cid]["total_commits"] = len(counts[cid])
        else:
            table[cid] = dict(contributor_id=cid, login=people[cid]["login"], total_commits=len(counts[cid]))
    return table


def sync_batch(tables, rows, run_ts, max_commits=1000, run_ts_of=None):
    """One batch over ``rows`` applied to ``tables`` (dict of lists of dicts); returns new tables and rows."""
    run_ts_of = run_ts_of or (lambda p: run_ts)
    people = merge_contributors(tables["contributors"], parsed_contributors(rows))
    capped = capped_commits(rows, max_commits)
    res = resolve(capped, people)
    stored = {c["sha"] for c in tables["commits"]}
    inserted = new_commits(stored, res, run_ts)
    repos = merge_repositories(tables["repositories"], parsed_repositories(rows), run_ts_of)
    for c in inserted.values():
        if c["repo_id"] in repos:
            repos[c["repo_id"]]["last_synced_at"] = run_ts
    summary = refresh_summary(tables["contributor_summary"], people, tables["commits"], inserted)
    langs = merge_languages(tables["languages"], parsed_languages(rows))
    top = max([r["id"] for r in tables["sync_log"]], default=0)
    log = []
    acc = accepted(rows)
    runs = sorted({r["run_id"] for r, i in acc})
    for run in runs:
        top += 1
        repo_id = next(i["run_repo_id"] for r, i in acc if r["run_id"] == run)
        contributors_n = sum(i["elements"] for r, i in acc if r["run_id"] == run and r["endpoint"] == "contributors")
        log.append(dict(id=top, repo_id=repo_id, synced_at=run_ts, contributors_fetched=contributors_n,
                        commits_fetched=sum(1 for c in capped if c["run_id"] == run)))
    new = dict(repositories=list(repos.values()), contributors=list(people.values()),
               commits=list(tables["commits"]) + [{k: v for k, v in c.items() if k != "run_id"}
                                                   for c in inserted.values()],
               languages=list(langs.values()), sync_log=list(tables["sync_log"]) + log,
               contributor_summary=list(summary.values()))
    return new, inserted, log, res


def replay_runs(tables, rows, max_commits=1000):
    """Apply each accepted run alone, in run_id order, at its repository fetch time."""
    acc = accepted(rows)
    run_ts = {r["run_id"]: r["fetched_at"] for r, i in acc if r["endpoint"] == "repository"}
    appended = {}
    for run in sorted(run_ts):
        mine = [r for r in rows if r["run_id"] == run]
        tables, inserted, log, res = sync_batch(tables, mine, run_ts[run], max_commits)
        appended.update(inserted)
    return tables, appended


def run_report(rows, stored_commits, people_table, max_commits=1000):
    acc = accepted(rows)
    capped = capped_commits(rows, max_commits)
    res = resolve(capped, people_table)
    inserted = new_commits({c["sha"] for c in stored_commits}, res, None)
    out = {}
    for run in {r["run_id"] for r in rows}:
        repo_id = min(r["repo_id"] for r in rows if r["run_id"] == run)
        mine = [(r, i) for r, i in acc if r["run_id"] == run]
        ok = any(r["endpoint"] == "repository" for r, i in mine)
        if not ok:
            out[run] = (run, repo_id, False, 0, 0, 0, 0, 0, 0)
            continue
        out[run] = (run, repo_id, True,
                    sum(1 for r, i in mine if r["endpoint"] == "contributors"),
                    sum(1 for r, i in mine if r["endpoint"] == "commits"),
                    sum(i["elements"] for r, i in mine if r["endpoint"] == "contributors"),
                    sum(1 for c in capped if c["run_id"] == run),
                    sum(1 for c in inserted.values() if c["run_id"] == run),
                    sum(1 for c in res if c["run_id"] == run and c["contributor_id"] is None))
    return sorted(out.values())


def shared_history(rows, stored_commits, max_commits=1000):
    repos = defaultdict(set)
    stored = {}
    for c in stored_commits:
        repos[c["sha"]].add(c["repo_id"])
        stored[c["sha"]] = c["repo_id"]
    first = {}
    for c in sorted(capped_commits(rows, max_commits), key=lambda c: (c["run_id"], c["page"], c["pos"])):
        repos[c["sha"]].add(c["repo_id"])
        first.setdefault(c["sha"], c["repo_id"])
    return sorted((sha, stored.get(sha, first.get(sha)), len(rs)) for sha, rs in repos.items() if len(rs) >= 2)


def unresolved(res, people_table):
    shas = defaultdict(set)
    for c in res:
        if c["author_login"] is not None and c["contributor_id"] is None:
            shas[c["author_login"]].add(c["sha"])
    folded = {}
    for p in people_table.values():
        if p["login"] is not None:
            k = p["login"].lower()
            folded[k] = min(folded.get(k, p["login"]), p["login"])
    return sorted((login, len(s), folded.get(login.lower())) for login, s in shas.items())
