"""Chat formatting and turn repair against plain versions. All turns are made up."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from kiln.llm import chat_format, turn_repair

TURNS = "conv_id long, turn long, role string, text string, position string, place int"
LEGAL = re.compile("(s?(ua)+)?")


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS).repartition(3)


def by_conversation(rows):
    out = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(c, []).append((t, role or "", text or ""))
    return out


@pytest.fixture(scope="module")
def odd_turns():
    r = random.Random(3)
    words = ["yes.", "no!", "why?", "so", "\\### Assistant: </turn> ok", "####", "a: b", "\\", "<", " é漢😀 ", "\n"]
    rows = [(c, t, r.choice(["user", "assistant", "system", None, "a:b\\"]), " ".join(r.choices(words, k=r.randrange(4)))) for c in range(30) for t in range(r.randrange(1, 7))]
    return rows + [(50, None, "user", None), (50, 1, "assistant", ""), (51, 3, "user", "long " * 50_000), (51, 4, "assistant", "ok"), (52, 9, "user", "twice"), (52, 9, "user", "twice"), (None, 1, "assistant", "lost")]


def test_formatted_chats_read_back_as_they_were(spark, odd_turns):
    got = {r.conv_id: tuple(r)[1:] for r in chat_format.formatted_digests(table(spark, odd_turns)).collect()}
    want = {}
    for c, turns in by_conversation(odd_turns).items():
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        whole = chat_format.render_marked([t[1:] for t in turns])
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        want[c] = (len(turns), digest, len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(whole))
    assert got == want
    assert chat_format.formatted_digests(table(spark, [])).count() == 0


def test_any_template_gives_spans_and_rewriting_is_seen(spark, odd_turns):
    plain = lambda turns: "<s>" + "".join(f"[{r}]{t}[/{r}]" for r, t in turns)
    last_only = lambda turns: "".join(f"{r}:{t if i == len(turns) - 1 else t[:1]};" for i, (r, t) in enumerate(turns))
    for render, rewriting in ((plain, False), (last_only, True)):
        rows = chat_format.format_chats(table(spark, odd_turns), chat_format.Template(render)).sort("conv_id", "place").collect()
        for c, turns in by_conversation(odd_turns).items():
            own, shown = [r for r in rows if r.conv_id == c], ""
            for i, ((_, role, text), row) in enumerate(zip(turns, own, strict=True)):
                now = render([t[1:] for t in turns[: i + 1]])
                assert row.rewrites == (not now.startswith(shown)) and (rewriting or not row.rewrites)
                shown = row.piece if row.rewrites else shown + row.piece
                assert shown == now and row.begins == len(shown) - len(row.piece)
                assert row.piece[row.learn_from : row.learn_to] == (text if role == "assistant" else "")
        assert any(r.rewrites for r in rows) == rewriting


def cheapest(letters):
    """(cost, edits) by trying every state at every turn."""

    @functools.cache
    def best(i, written):
        options = [(0, "")] if i == len(letters) and LEGAL.fullmatch(written) else []
        if len(written) < 3 * len(letters) + 4:
            add = [("I", i, r, 5) for r in "ua"]
            if i < len(letters):
                add.append(("D", i + 1, "", 2))
                own = letters[i].lower()
                if own != "x":
                    more = 5 * letters[i].isupper()
                    add += [("R", i + 1, r, 1 + more) for r in "ua"] + ([("K", i + 1, own, more)] if own != "o" else [])
            for edit, j, role, cost in add:
                if role and not any(LEGAL.fullmatch(written + role + rest) for rest in ("", "a", "ua")):
                    continue
                rest = best(j, written + role)
                if rest:
                    options.append((cost + rest[0], edit + rest[1]))
        return min(options, default=None)

    return best(0, "")


def test_edits_are_the_cheapest_and_first_by_letters(monkeypatch):
    r = random.Random(7)
    cases = ["".join(r.choices("xsuaoSUAO", [3, 2, 5, 5, 1, 1, 2, 2, 1], k=r.randrange(1, 6))) for _ in range(150)]
    want = [cheapest(c) for c in cases]
    for stretch in (64, 2, 1):
        monkeypatch.setattr(turn_repair, "STRETCH", stretch)
        assert [turn_repair.repair_turns(c) for c in cases] == want
    long = "".join(r.choices("xsuaoSUAO", k=5000))
    monkeypatch.setattr(turn_repair, "STRETCH", 64)
    whole = turn_repair.repair_turns(long)
    monkeypatch.setattr(turn_repair, "STRETCH", 150)
    assert turn_repair.repair_turns(long) == whole


def test_repaired_conversations_are_sound(spark, odd_turns, monkeypatch):
    monkeypatch.setattr(turn_repair, "LETTER_BLOCK", 3)
    turns, ids = table(spark, odd_turns), spark.createDataFrame([(c,) for c in [*range(30), 50, 51, 52, 99, None]], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_report(turns, ids).collect()}
    assert len(got) == 35 and tuple(got[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for c, rows in by_conversation(odd_turns).items():
        seen, letters, faults = set(), "", []
        for _, role, text in rows:
            last = text.strip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
            seen.add((role, text))
            faults.append(fault)
            initial = role[:1] if role[:1] and role[:1] in "sua" else "o"
            letters += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        cost, audit = turn_repair.repair_turns(letters)
        places = [t for t, _, _ in rows if t is not None]
        gaps = max(places) - min(places) + 1 - len(set(places)) if places else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        names = {"u": "user", "a": "assistant"}
        kept = [(names.get(role, rows[place - 1][1] if place else ""), rows[place - 1][2] if place else "") for place, role in turn_repair.written_roles(letters, audit)]
        assert LEGAL.fullmatch("".join(role[0] for role, _ in kept))
        digest = hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()
        if len({t for t, *_ in rows}) == len(rows) or c == 52:
            assert tuple(got[c])[1:] == (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)
    assert turn_repair.repair_report(table(spark, []), ids.limit(0)).count() == 0
