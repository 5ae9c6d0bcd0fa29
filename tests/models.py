"""Straightforward one-row-at-a-time Python models of the order-dependent jobs.

They read the same Parquet tables with pandas and loop in sequence order; the
Spark jobs must give the same answers.
"""

from __future__ import annotations

import os

import pandas as pd


def table(location: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(location, f"{name}.parquet"))


def _val(v):
    return None if pd.isna(v) else v


def issue_model(location: str):
    books = table(location, "books")
    members = set(table(location, "members")["member_id"].dropna().astype("int64"))
    loans = table(location, "loans")
    stock = {int(b): _val(s) for b, s in zip(books["book_id"], books["available_copies"])}
    top = int(loans["transaction_id"].max()) if len(loans) else 0
    out = {}
    issued = 0
    for r in table(location, "issue_requests").sort_values("request_seq").itertuples():
        book, member = _val(r.book_id), _val(r.member_id)
        if book is None or int(book) not in stock:
            out[r.request_seq] = ("unknown_book", None)
        elif stock[int(book)] is None:
            out[r.request_seq] = ("unknown_stock", None)
        elif stock[int(book)] <= 0:
            out[r.request_seq] = ("out_of_stock", None)
        elif member is not None and int(member) not in members:
            out[r.request_seq] = ("unknown_member", None)
        else:
            stock[int(book)] -= 1
            issued += 1
            out[r.request_seq] = ("issued", top + issued)
    return out, stock


def register_model(location: str):
    members = table(location, "members")
    ids = set(members["member_id"].dropna().astype("int64"))
    emails = {e.lower() for e in members["email"].dropna()}
    phones = set(members["phone"].dropna())
    out = {}
    for a in table(location, "member_applications").sort_values("request_seq").itertuples():
        mid, email, phone = _val(a.member_id), _val(a.email), _val(a.phone)
        clash = ((mid is not None and int(mid) in ids)
                 or (email is not None and email.lower() in emails)
                 or (phone is not None and phone in phones))
        out[a.request_seq] = not clash
        if not clash:
            if mid is not None:
                ids.add(int(mid))
            if email is not None:
                emails.add(email.lower())
            if phone is not None:
                phones.add(phone)
    return out


def replay_model(location: str):
    books = table(location, "books")
    stock = {int(b): int(s) for b, s in zip(books["book_id"], books["available_copies"])
             if not pd.isna(s) and s >= 0}
    ev = table(location, "stock_events").drop_duplicates("seq").sort_values("seq")
    out = {}
    for e in ev.itertuples():
        if e.kind not in ("issue", "return") or pd.isna(e.book_id) or int(e.book_id) not in stock:
            continue
        b = int(e.book_id)
        if e.kind == "return":
            stock[b] += 1
            out[e.seq] = (b, True, stock[b])
        elif stock[b] > 0:
            stock[b] -= 1
            out[e.seq] = (b, True, stock[b])
        else:
            out[e.seq] = (b, False, stock[b])
    return out
