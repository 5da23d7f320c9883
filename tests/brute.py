"""A plain-Python statement of the transcription rules, row by row.

It reads the snapshot with pyarrow and decides every queued job with
ordinary loops, independently of the Spark code, so the Spark jobs can be
checked against it. The work queue itself comes from the reference SQL,
which other tests check against the Spark queue.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

from tests.compare import duck
from voxqueue.plans.selection import WORK_QUEUE_SQL

LANGS = {"en": "en-US", "ja": "ja-JP", "zh": "cmn-Hans-CN", "es": "es-ES",
         "ru": "ru-RU", "de": "de-DE", "fr": "fr-FR", "ko": "ko-KR"}
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
IDENT = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")


def quote_names(text: str) -> str:
    """Quote bare object member names outside strings."""
    out, i, in_str, expect_name = [], 0, False, False
    while i < len(text):
        ch = text[i]
        if in_str:
            out.append(ch)
            if ch == "\\" and i + 1 < len(text):
                out.append(text[i + 1])
                i += 2
                continue
            if ch == '"':
                in_str = False
            i += 1
            continue
        if ch == '"':
            in_str = True
            expect_name = False
            out.append(ch)
            i += 1
            continue
        if ch in "{,":
            expect_name = True
            out.append(ch)
            i += 1
            continue
        if expect_name and not ch.isspace():
            m = IDENT.match(text, i)
            if m:
                j = m.end()
                k = j
                while k < len(text) and text[k].isspace():
                    k += 1
                if k < len(text) and text[k] == ":":
                    out.append('"' + m.group(0) + '"')
                    i = j
                    expect_name = False
                    continue
            expect_name = False
        out.append(ch)
        i += 1
    return "".join(out)


def parse_manifest(value):
    """(bad, manifest dict or None)."""
    if value is None or value.strip() == "":
        return True, None
    text = value.lstrip()
    if not text.startswith("{"):
        return True, None
    try:
        obj, _ = json.JSONDecoder().raw_decode(quote_names(text))
    except ValueError:
        return True, None
    if not isinstance(obj, dict):
        return True, None
    clips = obj.get("audioResultBySegment")
    if not isinstance(clips, list):
        obj.pop("audioResultBySegment", None)
        clips = []
    for c in clips:
        idx = c.get("index") if isinstance(c, dict) else None
        if isinstance(idx, str):
            if not INT_TEXT.fullmatch(idx):
                return True, None
        elif idx is not None and type(idx) is not int:
            return True, None
        if idx is not None and not -2**31 <= int(idx) < 2**31:
            return True, None
    return False, obj


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def clip_path(clip):
    if not isinstance(clip, dict):
        return None
    af = clip.get("audioFile")
    if not isinstance(af, dict):
        return None
    return _text(af.get("filePath"))


def clip_index(clip):
    if not isinstance(clip, dict) or clip.get("index") is None:
        return 0
    return int(clip["index"])


def reply_text(results):
    """(failed, text) of a reply's results."""
    if results is None:
        return True, None
    for alts in results:
        if alts is None or len(alts) == 0 or alts[0] is None:
            return True, None
    return False, "".join(alts[0] for alts in results)


class Snapshot:
    """The tables a pass needs, as Python structures."""

    def __init__(self, source: str):
        self.source = source
        con = duck(source)
        self.queue = [dict(zip([d[0] for d in con.description], r))
                      for r in con.execute(WORK_QUEUE_SQL).fetchall()]
        masters = pq.read_table(f"{source}/job_masters.parquet").to_pylist()
        self.master_project = {m["id"]: m["project_id"] for m in masters}
        self.audio = {}
        for a in pq.read_table(f"{source}/audio_store.parquet").to_pylist():
            have = self.audio.get(a["path"])
            self.audio[a["path"]] = a["content"] if have is None else have
        self.replies = {r["path"]: r for r in
                        pq.read_table(f"{source}/recognitions.parquet").to_pylist()}
        self.results = pq.read_table(f"{source}/job_sub_results.parquet").to_pylist()

    def stored(self, path):
        return path is not None and self.audio.get(path) is not None

    def reply(self, path):
        """(failed, results) the stand-in recognizer gives for a path."""
        r = self.replies.get(path)
        if r is None or r["error"] is not None or r["results"] is None:
            return True, None
        return False, r["results"]


def outcomes(snap: Snapshot) -> dict:
    """Per queued job key: dict of state, value, reason, clip facts."""
    out = {}
    for job in snap.queue:
        key = (job["job_master_id"], job["job_sub_id"])
        bad, m = parse_manifest(job["value"])
        lang = LANGS.get(job["to_lang"]) if job["to_lang"] is not None else None
        has_list = (not bad) and m.get("audioResultBySegment") is not None
        clips = m.get("audioResultBySegment") if has_list else None
        rec = {"bad": bad, "manifest": m, "lang": lang, "has_list": has_list,
               "clip_count": len(clips) if has_list else None, "clips": [],
               "user_id": job["user_id"], "project_id": snap.master_project.get(key[0]),
               "state": job["state"]}
        reason, failed_pos, items = None, None, []
        if bad:
            reason = "BAD_MANIFEST"
        elif lang is None:
            reason = "BAD_LANGUAGE"
        elif not has_list:
            reason = "NO_CLIP_LIST"
        else:
            for pos, clip in enumerate(clips):
                path = clip_path(clip)
                missing = not snap.stored(path)
                info = {"pos": pos, "path": path, "index": clip_index(clip),
                        "file_name": _text(clip["audioFile"].get("storageFileName"))
                        if isinstance(clip, dict) and isinstance(clip.get("audioFile"), dict)
                        else None,
                        "missing": missing}
                if missing:
                    info["error"] = "AUDIO_MISSING"
                else:
                    rfailed, results = snap.reply(path)
                    tfailed, text = reply_text(results)
                    info["recognizer_failed"] = rfailed
                    info["results"] = results
                    info["error"] = "RECOGNIZER_ERROR" if (rfailed or tfailed) else None
                    info["text"] = text
                rec["clips"].append(info)
                if info["error"] and reason is None:
                    reason, failed_pos = info["error"], pos
                items.append({"index": info["index"], "sttText": info.get("text")})
        rec["reason"] = reason
        rec["failed_pos"] = failed_pos
        rec["out_state"] = "FAIL" if reason else "COMPLETE"
        rec["items"] = None if reason else items
        rec["value"] = "ERROR" if reason else json.dumps(items, ensure_ascii=False)
        out[key] = rec
    return out
