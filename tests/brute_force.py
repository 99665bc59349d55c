"""Brute-force reference implementations of the distributed Spark operators."""

import math
import re
from collections import defaultdict, deque
from datetime import timedelta
from decimal import Decimal

import numpy as np


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def reference_thin(rows):
    """Return the latest rows per host and minute, including ties. Each row must start with (time, host)."""
    rows_with_host = [row for row in rows if row[1] is not None]
    groups = group_rows(
        rows_with_host, lambda row: (row[1], row[0].replace(second=0, microsecond=0))
    ).values()
    return [
        row
        for group in groups
        for row in group
        if row[0] == max(other[0] for other in group)
    ]


def reference_simplify(points, tolerance):
    """Simplify time-ordered (time, value) points with Ramer-Douglas-Peucker, using vertical distance."""
    retained_indices = {0, len(points) - 1}
    pending_segments = [(0, len(points) - 1)]
    while pending_segments:
        left, right = pending_segments.pop()
        (start_time, start_value), (end_time, end_value) = points[left], points[right]
        distances = {
            index: abs(
                value
                - start_value
                - (end_value - start_value)
                * ((time - start_time) / (end_time - start_time))
            )
            for index, (time, value) in enumerate(points[left + 1 : right], left + 1)
        }
        max_distance = max(distances.values(), default=0)
        if max_distance > tolerance + 1e-9:
            pivot = min(
                index
                for index, distance in distances.items()
                if distance >= max_distance - 1e-9
            )
            retained_indices.add(pivot)
            pending_segments += [(left, pivot), (pivot, right)]
    return [points[index] for index in sorted(retained_indices)]


def reference_deadband(points, threshold, heartbeat=timedelta(hours=1)):
    retained_points = [(*points[0], "first")]
    for time, value in points[1:]:
        if abs(value - retained_points[-1][1]) >= threshold:
            retained_points.append((time, value, "change"))
        elif time - retained_points[-1][0] >= heartbeat:
            retained_points.append((time, value, "heartbeat"))
    return retained_points


def find_best_clustering_cost(points, k, tries=300):
    rng, costs = np.random.default_rng(7), []
    for _ in range(tries):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(20):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def _read_until(chars, delimiters, escapable=""):
    """Consume through the next unescaped delimiter and return (token, delimiter); the delimiter is "" at end of line."""
    token_chars = []
    while chars and chars[0] not in delimiters:
        char = chars.popleft()
        token_chars.append(
            chars.popleft()
            if char == "\\" and chars and chars[0] in escapable
            else char
        )
    return "".join(token_chars), chars.popleft() if chars else ""


def _read_name(chars, *allowed_delimiters):
    name, delimiter = _read_until(chars, ", =", ", =\\")
    if not name or delimiter not in allowed_delimiters:
        raise ValueError(name)
    return name, delimiter


def _read_value(chars):
    """Parse a field value and return its (type, float, integer, boolean, string) tuple and the next delimiter."""
    if chars and chars[0] == '"':
        chars.popleft()
        (text, closing_quote), (trailing, delimiter) = _read_until(
            chars, '"', '"\\'
        ), _read_until(chars, ", ")
        if not closing_quote or trailing:
            raise ValueError(text)
        return ("string", None, None, None, text), delimiter
    text, delimiter = _read_until(chars, ", ")
    if text.lower() in ("t", "true", "f", "false"):
        return ("boolean", None, None, text[0] in "tT", None), delimiter
    if re.fullmatch("-?[0-9]+i", text) and -(2**63) <= int(text[:-1]) < 2**63:
        return ("integer", None, Decimal(int(text[:-1])), None, None), delimiter
    if re.fullmatch("[0-9]+u", text) and int(text[:-1]) < 2**64:
        return ("unsigned", None, Decimal(int(text[:-1])), None, None), delimiter
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text) and math.isfinite(
        float(text)
    ):
        return ("float", float(text), None, None, None), delimiter
    raise ValueError(text)


def parsed_line(line):
    """Parse a line into (measurement, tags, fields, timestamp), or return None if it is malformed."""
    if line is None or "\n" in line or "\r" in line:
        return None
    chars, tags, fields = deque(line), [], []
    try:
        measurement, delimiter = _read_name(chars, ",", " ")
        while delimiter == ",":
            (name, _), (value, delimiter) = _read_name(chars, "="), _read_name(
                chars, ",", " "
            )
            tags.append((name, value))
        while not fields or delimiter == ",":
            (name, _), (value, delimiter) = _read_name(chars, "="), _read_value(chars)
            fields.append((name, *value))
    except ValueError:
        return None
    timestamp = "".join(chars)
    names = [entry[0] for entry in tags + fields]
    if (
        len(set(names)) < len(names)
        or delimiter
        and not (re.fullmatch("[0-9]+", timestamp) and int(timestamp) < 2**63)
    ):
        return None
    return measurement, dict(tags), fields, int(timestamp) if delimiter else None
