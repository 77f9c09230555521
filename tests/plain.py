"""Naive single-node reference implementations for validating the Spark steps that SQL cannot express."""

import re
import string
from datetime import UTC, datetime, time, timedelta
from math import copysign, sqrt
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pandas as pd

from brinkwatch.schemas import FEATURES
from tests.support import read_landing_table, run_sql_statement


def feed_items(payload: str | None) -> list[ElementTree.Element] | None:
    """Return the items of an RSS document, or ``None`` if the payload is not well-formed RSS."""
    try:
        root = ElementTree.fromstring(payload or "")
    except ElementTree.ParseError:
        return None
    return root.findall("channel/item") if root.tag == "rss" else None


def _text(element: ElementTree.Element | None) -> str:
    return (
        "" if element is None else "".join(element.itertext()).strip(string.whitespace)
    )


def _parse_published_time(rfc822: str, iso: str) -> datetime | None:
    candidates = []
    if match := re.fullmatch(
        r"(?:\w{3}, )?(\d\d? \w{3} \d{4} \d\d:\d\d:\d\d) (GMT|UTC|[+-]\d{4})", rfc822
    ):
        candidates.append(
            (
                f"{match[1]} {'+0000' if match[2].isalpha() else match[2]}",
                "%d %b %Y %H:%M:%S %z",
            )
        )
    if match := re.fullmatch(r"(.{10}T\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)", iso):
        candidates.append((match[1] + match[2], "%Y-%m-%dT%H:%M:%S%z"))
    for text, fmt in candidates:
        try:
            return datetime.strptime(text, fmt).astimezone(UTC)
        except ValueError:
            continue
    return None


def distinct_responses(landing_dir: str | Path, table_name: str) -> list[dict]:
    """Return the rows of a landing table, deduplicated by ``response_id``."""
    return list(
        {
            row["response_id"]: row
            for row in read_landing_table(landing_dir, table_name).to_pylist()
        }.values()
    )


def feed_entries(landing_dir: str | Path) -> list[dict]:
    """Parse the entries of all feed responses, skipping malformed payloads."""
    entries = []
    for response in distinct_responses(landing_dir, "feed_responses"):
        for position, item in enumerate(
            feed_items(response.pop("payload")) or [], start=1
        ):
            title, link, rfc822, iso = (
                _text(item.find(tag)) for tag in ("title", "link", "pubDate", "updated")
            )
            fields = {
                "entry_pos": position,
                "title": title,
                "link": link,
                "published_utc": _parse_published_time(rfc822, iso),
            }
            entries.append(response | fields)
    return entries


def sentiment(title: str, lexicon: dict[str, dict]) -> float:
    """Compute a title's sentiment score using the core VADER rules."""
    tokens = [
        token
        for raw_token in re.split(r"(?a)\s+", title)
        if (token := raw_token.strip(string.punctuation))
    ]
    words = [token.lower() for token in tokens]
    kinds = [lexicon.get(word, {}).get("kind") for word in words]
    is_all_caps = [
        bool(re.search("[A-Z]", token)) and not re.search("[a-z]", token)
        for token in tokens
    ]
    total = 0.0
    for position in (i for i, kind in enumerate(kinds) if kind == "word"):
        valence = lexicon[words[position]]["valence"]
        if is_all_caps[position] and not all(is_all_caps):
            valence += 0.733 * np.sign(valence)
        for kind, decay in zip(reversed(kinds[:position]), (1, 0.95, 0.9)):
            valence += (
                {"booster": 0.293, "dampener": -0.293}.get(kind, 0)
                * decay
                * np.sign(valence)
            )
            valence *= -0.74 if kind == "negation" else 1
        if "but" in words:
            valence *= 0.5 if position < words.index("but") else 1.5
        total += valence
    if abs(total) < 1e-9:
        return 0.0
    emphasis = 0.292 * min(title.count("!"), 4) + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(
        title.count("?"), 0.96
    )
    total += copysign(emphasis, total)
    return round(total / sqrt(total * total + 15), 4)


def news(landing_dir: str | Path) -> list[dict]:
    """Return the expected rows of the news table, including ``pulled_at``."""
    lexicon = {
        row["token"]: row
        for row in read_landing_table(landing_dir, "lexicon").to_pylist()
    }
    return [
        entry
        | {
            "query": entry["ticker"].split(".")[0],
            "date": entry["published_utc"].date(),
            "sentiment": sentiment(entry["title"], lexicon),
        }
        for entry in feed_entries(landing_dir)
        if entry["entry_pos"] <= 200
        and entry["published_utc"]
        and entry["published_utc"]
        >= datetime.combine(entry["pulled_at"].date() - timedelta(days=90), time(), UTC)
    ]


def split_rows(landing_dir: str | Path) -> pd.DataFrame:
    """Return the complete rows of the train/test split, joined to their features and country, in time order."""
    df = (
        run_sql_statement(landing_dir, "chronological_split")
        .to_pandas()
        .merge(run_sql_statement(landing_dir, "build_features").to_pandas())
    )
    return df.merge(
        run_sql_statement(landing_dir, "issuer_countries").to_pandas()
    ).sort_values("row_pos", ignore_index=True)


class ReferenceLogisticFit:
    """Class-balanced, L2-regularized logistic regression, fit to convergence by iteratively reweighted least squares."""

    def __init__(
        self, train: pd.DataFrame, features: tuple[str, ...] = FEATURES, c: float = 1.0
    ) -> None:
        self.features = list(features)
        values = train[self.features].to_numpy(float)
        labels = train["distress"].to_numpy()
        self.means = values.mean(axis=0)
        self.scales = np.where(values.std(axis=0) < 1e-12, 1, values.std(axis=0))
        design = np.column_stack(
            [(values - self.means) / self.scales, np.ones(len(labels))]
        )
        sample_weights = c * len(labels) / (2 * np.bincount(labels)[labels])
        penalty = np.diag([1.0] * len(features) + [0.0])
        coefficients = np.zeros(len(features) + 1)
        for _ in range(200):
            scores = (1 + np.tanh(design @ coefficients / 2)) / 2
            gradient = (
                design.T @ (sample_weights * (scores - labels)) + penalty @ coefficients
            )
            hessian = (
                design.T @ (design * (sample_weights * scores * (1 - scores))[:, None])
                + penalty
            )
            coefficients -= np.linalg.solve(hessian, gradient) / 4
        assert np.abs(gradient).max() < 1e-6
        self.weights = coefficients[:-1]
        self.intercept = coefficients[-1]

    def scores(self, df: pd.DataFrame) -> np.ndarray:
        """Return the predicted probability for each row, filling missing features with 0."""
        values = df[self.features].astype(float).fillna(0).to_numpy()
        return (
            1
            + np.tanh(
                (self.intercept + (values - self.means) / self.scales @ self.weights)
                / 2
            )
        ) / 2


def auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    """Compute ROC AUC by comparing every positive/negative pair. Return ``None`` if either class is absent."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(margins) + 1).mean() / 2) if margins.size else None


def f1(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute the F1 score at a threshold of 0.5."""
    labels = np.asarray(labels)
    predictions = np.asarray(scores) >= 0.5
    return 2 * (labels * predictions).sum() / max(labels.sum() + predictions.sum(), 1)
