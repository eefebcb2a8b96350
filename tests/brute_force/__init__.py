"""Brute-force reference implementations of the jobs that SQL cannot express. They share no code with the library.

Each function is named after a job, takes the tables as lists of dictionaries, and yields the job's rows as tuples.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def label(tables: dict, list_name: str, verifier: str | None) -> str:
    return (
        "PELINDO"
        if {"verifier": verifier, "list_name": list_name} in tables["verifier_lists"]
        else "NON PELINDO"
    )
