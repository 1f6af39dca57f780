"""Builders for small input tables. All names, titles and response bodies are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
_NAME_STRUCT = pa.struct({"name": TEXT})
_CREDITS = pa.list_(pa.struct({"artist": pa.struct({"id": TEXT})}))
_TRACKS = pa.list_(
    pa.struct({"recording": pa.map_(TEXT, TEXT), "artist_credit": _CREDITS})
)
_TEXT_LIST_COLUMNS = dict.fromkeys(
    ["node_names", "genders", "cities", "countries"], pa.list_(TEXT)
)

TABLE_COLUMNS = {
    "artists": dict(
        artist_id=TEXT,
        artist_name=TEXT,
        artist_type=TEXT,
        gender=TEXT,
        area=_NAME_STRUCT,
        begin_area=_NAME_STRUCT,
    ),
    "releases": dict(
        owner_id=TEXT,
        release_pos=LONG,
        release_id=TEXT,
        title=TEXT,
        release_date=TEXT,
        fetched_at=TIME,
        media=pa.list_(pa.struct({"tracks": _TRACKS})),
    ),
    "search_responses": dict(
        search_id=LONG,
        lineup_id=LONG,
        list_pos=LONG,
        query_text=TEXT,
        fetched_at=TIME,
        body=TEXT,
    ),
    "release_pages": dict(
        page_id=LONG, owner_id=TEXT, page_offset=LONG, fetched_at=TIME, body=TEXT
    ),
    "hit_reviews": dict(search_id=LONG, artist_id=TEXT),
    "charts": dict(
        chart_id=LONG,
        padding=pa.float64(),
        **_TEXT_LIST_COLUMNS,
        release_counts=pa.list_(LONG),
    ),
    "matrix_rows": dict(chart_id=LONG, row_idx=LONG, weights=pa.list_(LONG)),
    "saved_networks": dict(save_id=LONG, chart_id=LONG, saved_at=TIME, body=TEXT),
    "focus_requests": dict(
        request_id=LONG, chart_id=LONG, node_idx=LONG, asked_at=TIME
    ),
    "display_labels": dict(
        label_id=LONG, field_name=TEXT, stored_value=TEXT, display_value=TEXT
    ),
    "supplier": dict(s_suppkey=LONG, s_name=TEXT),
    "lineitem": dict(l_orderkey=LONG, l_suppkey=LONG, l_linenumber=pa.int32()),
    "duplicate_reviews": dict(
        review_id=LONG, a_id=TEXT, b_id=TEXT, same_artist=pa.bool_(), reviewed_at=TIME
    ),
}
TABLE_COLUMNS |= {
    f"imported_{table}": TABLE_COLUMNS[table] for table in ("artists", "releases")
}


def _write_parquet(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(TABLE_COLUMNS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write one Parquet file per table. Omitted tables are written empty; tables passed as None are skipped."""
    for table in TABLE_COLUMNS:
        if (rows := tables.get(table, [])) is not None:
            _write_parquet(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def append_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a part file to a table stored as a directory."""
    table_dir = data_dir / f"{table}.parquet"
    _write_parquet(
        table_dir / f"part-{len(list(table_dir.glob('part-*')))}.parquet", table, rows
    )


def at(hours: float) -> datetime:
    return datetime(2025, 3, 28) + timedelta(hours=hours)


def artist(
    artist_id, name=None, kind="Person", gender=None, country=None, city=None
) -> dict:
    profile = dict(artist_name=name, artist_type=kind, gender=gender)
    return dict(
        artist_id=artist_id,
        **profile,
        area={"name": country},
        begin_area=city and {"name": city},
    )


def track(*credited_ids, song="song") -> dict:
    """Build a track crediting the given artist IDs. The recording is empty if ``song`` is None or empty."""
    credits = [{"artist": {"id": artist_id}} for artist_id in credited_ids]
    return {
        "recording": {"id": song, "length": "1"} if song else {},
        "artist_credit": credits,
    }


def release(
    owner_id, release_pos, title, *tracks, release_id=None, date=None, hours=0
) -> dict:
    key_fields = dict(
        owner_id=owner_id,
        release_pos=release_pos,
        release_id=release_id or f"{owner_id}/{release_pos}",
    )
    return dict(
        **key_fields,
        title=title,
        release_date=date,
        fetched_at=at(hours),
        media=[{"tracks": list(tracks)}],
    )


def hit(
    artist_id, name=None, kind="Person", gender=None, country=None, city=None, score=100
) -> dict:
    areas = {
        "area": country and {"name": country},
        "begin-area": city and {"name": city},
    }
    fields = {
        "id": artist_id,
        "name": name,
        "type": kind,
        "gender": gender,
        "score": score,
        **areas,
    }
    return {key: value for key, value in fields.items() if value is not None}


def search(search_id, lineup_id, list_pos, query, *hits, hours=0) -> dict:
    body = json.dumps({"count": len(hits), "artists": hits})
    return dict(
        search_id=search_id,
        lineup_id=lineup_id,
        list_pos=list_pos,
        query_text=query,
        fetched_at=at(hours),
        body=body,
    )


def page(page_id, owner_id, *releases, offset=0, size=None, hours=0) -> dict:
    """Build a raw API response page from rows in the ``releases`` table schema."""
    api_releases = [
        row
        and {
            "id": row["release_id"],
            "title": row["title"],
            "date": row["release_date"],
            "media": row["media"],
        }
        for row in releases
    ]
    body = json.dumps({"release-count": size, "releases": api_releases}).replace(
        "artist_credit", "artist-credit"
    )
    return dict(
        page_id=page_id,
        owner_id=owner_id,
        page_offset=offset,
        fetched_at=at(hours),
        body=body,
    )


def matrix(chart_id, rows) -> list[dict]:
    return [
        dict(chart_id=chart_id, row_idx=i, weights=row) for i, row in enumerate(rows)
    ]


def make_network_tables(
    ids, edge_weights: dict[tuple[str, str], int]
) -> dict[str, list[dict]]:
    """Build artist and release tables in which each (host, guest) edge has as many distinct titles as its weight."""
    duets = [
        (host, guest, n)
        for (host, guest), weight in edge_weights.items()
        for n in range(weight)
    ]
    releases = [
        release(host, pos, f"Duet {n}", track(guest))
        for pos, (host, guest, n) in enumerate(duets)
    ]
    return {
        "artists": [artist(artist_id, artist_id) for artist_id in ids],
        "releases": releases,
    }
