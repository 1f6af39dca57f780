"""Generate small test tables with frequent nulls, tied values, duplicates and malformed values.

All data is synthetic, including the deliberately corrupted response bodies.
"""

import json
from itertools import combinations, pairwise
from random import Random

from tests.tables import (
    artist,
    at,
    hit,
    matrix,
    make_network_tables,
    page,
    release,
    search,
    track,
)

IDS = [f"id{n:02}" for n in range(22)]
KNOWN_IDS = IDS[:18]
NAMES = [
    "Inés Marín",
    "INES MARIN",
    "Inés Marín",
    " Ines  Marin",
    "Ines Martin",
    "Ñu",
    "nu",
    "Al",
]
NAMES += ["Λόρα", "ΛΟΡΑ", "Лена", "ミナ🎺", "", " ", "x" * 300, None]
SEARCH_QUERIES = [
    *NAMES,
    "Inez Marim",
    "ines\tmarin",
    "nes Marinn",
    "Лина",
    "ミナ",
    "x" * 149 + "y" + "x" * 151,
    "nobody",
]
TITLES = [
    "Duo",
    "duo",
    "Dúo",
    "Dúo",
    "Duo ",
    "Split",
    "1999",
    'Say "when"',
    "a\nb",
    "",
    " ",
    "NA",
    None,
]
DATES = [
    "1999",
    "2004-05",
    "2012-01-31",
    "2016",
    "2018-07",
    "2021-03-04",
    "2024",
    "????-01-02",
    "199",
    "",
    None,
]
ARTIST_TYPES = ["Person", "Person", "Person", "Group", "person", None]
GENDERS = ["female", "male", "Male", "NA", "unknown", None]
PLACES = ["Spain", "Chile", "Ávila", "NA", "ALL", None]
HOUR_OFFSETS = [0, 0, 0.5, 1, 1, 1.25, 2, 50.5, 100, 167.9, 168, 200, 400]


class _RandomRowFactory(Random):
    def sometimes(self, value, *alternatives, chance=0.12):
        return self.choice(alternatives or [None]) if self.random() < chance else value

    def some(self, make_item, max_items):
        return [
            self.sometimes(make_item(), chance=0.06)
            for _ in range(self.randint(0, max_items))
        ]

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def spoiled(self, row):
        body = row["body"]
        corrupt_bodies = [
            None,
            "",
            " ",
            body[:-1],
            body[: len(body) // 2],
            body + "}",
            f"[{body}]",
            "<html></html>",
        ]
        corrupt_bodies += [
            '{"error": "busy"}',
            '{"artists": null, "releases": 7}',
            "null",
        ]
        return row | {"body": self.sometimes(body, *corrupt_bodies, chance=0.2)}

    def profile(self):
        return [
            self.choice(values)
            for values in (NAMES, ARTIST_TYPES, GENDERS, PLACES, PLACES)
        ]

    def track(self):
        base_track = track(
            *self.choices([*IDS[2:], None], k=self.randint(0, 3)),
            song=f"song{self.randrange(7)}",
        )
        base_track["artist_credit"] += self.sometimes([], [None], [{"artist": None}])
        recording = self.sometimes(
            base_track["recording"],
            None,
            {},
            {"id": None},
            {"title": "untitled"},
            chance=0.2,
        )
        return {
            "recording": recording,
            "artist_credit": self.sometimes(base_track["artist_credit"]),
        }

    def release(self, owner_id, release_pos):
        row = release(
            owner_id,
            release_pos,
            self.choice(TITLES),
            date=self.choice(DATES),
            hours=self.choice(HOUR_OFFSETS),
        )
        media = self.some(
            lambda: {"tracks": self.sometimes(self.some(self.track, 6))}, 2
        )
        return row | {
            "release_id": f"release{self.randrange(45)}",
            "media": self.sometimes(media),
        }

    def search(self, search_id):
        hits = self.some(
            lambda: hit(
                self.sometimes(self.choice(IDS)), *self.profile(), self.sometimes(90)
            ),
            5,
        )
        slot = self.randrange(6), 3 * self.randrange(9)
        return self.spoiled(
            search(
                search_id,
                *slot,
                self.choice(SEARCH_QUERIES),
                *hits,
                hours=self.choice(HOUR_OFFSETS),
            )
        )

    def page(self, page_id):
        owner_id = self.choice(IDS[4:])
        releases = self.some(
            lambda: self.release(owner_id, 0)
            | self.sometimes({}, {"release_id": None}),
            5,
        )
        offset = self.choice([0, 0, 100, 300])
        size = self.choice([None, -1, 0, 100, 101, 350])
        return self.spoiled(
            page(
                page_id,
                owner_id,
                *releases,
                offset=offset,
                size=size,
                hours=self.choice(HOUR_OFFSETS),
            )
        )

    def weights(self, n):
        values = self.sometimes(
            [0, 0, 1, 1, 2, 5, 2**33], [0], [0, 1, 1, None], [0, 1, 1, -1], chance=0.2
        )
        rows = [self.choices(values, k=n) for _ in range(n)]
        if self.random() < 0.4:
            rows = [
                [0 if i == j else rows[min(i, j)][max(i, j)] for j in range(n)]
                for i in range(n)
            ]
        return [
            self.sometimes(row, None, row[1:], [*row, 1], chance=0.15 / max(n, 1))
            for row in rows
        ]

    def matrix(self, chart_id):
        rows = matrix(chart_id, self.weights(self.choice([0, 1, 2, 4, 6, 6, 9, 14])))
        return self.sometimes(
            rows, rows[1:], [row | {"row_idx": row["row_idx"] + 1} for row in rows]
        )

    def chart(self, chart_id):
        pools = dict(
            node_names=NAMES,
            genders=GENDERS,
            cities=PLACES,
            countries=PLACES,
            release_counts=[0, 1, None],
        )
        arrays = {
            name: self.choices(pool, k=self.sometimes(6, 0, 2, 8))
            for name, pool in pools.items()
        }
        padding = self.sometimes(0.15, None, 0.0, -0.1, 2.0, float("nan"), chance=0.3)
        return dict(
            chart_id=chart_id,
            padding=padding,
            **{name: self.sometimes(arrays[name]) for name in arrays},
        )

    def node(self, weights):
        titles = self.choices(TITLES, k=self.randrange(3))
        fields = dict(
            zip(["name", "type", "gender", "country", "city"], self.profile()),
            id=self.choice(IDS[:9]),
        )
        fields |= {
            "record_list": titles,
            "number_releases": self.sometimes(len(titles), 9, chance=0.05),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() > 0.05
        }
        return self.sometimes(sampled_fields | {"colaborations": weights}, chance=0.01)

    def save(self, save_id):
        nodes = [
            self.node(row)
            for row in self.weights(self.choice([0, 1, 2, 3, 3, 4, 6, 42]))
        ]
        body = json.dumps({"artists": nodes}, indent=self.choice([None, "\t"]))
        chart_id = self.randrange(-2, 16)
        saved_at = at(self.choice(HOUR_OFFSETS))
        return self.spoiled(
            dict(save_id=save_id, chart_id=chart_id, saved_at=saved_at, body=body)
        )

    def request(self, request_id):
        chart_id = self.sometimes(3, *range(-1, 40), chance=0.7)
        node_idx = self.sometimes(self.randrange(-1, 8))
        return dict(
            request_id=request_id,
            chart_id=chart_id,
            node_idx=node_idx,
            asked_at=at(self.choice(HOUR_OFFSETS)),
        )

    def label(self, label_id):
        field, values = self.choice(
            [
                ("name", NAMES),
                ("gender", GENDERS),
                ("type", ["author", *ARTIST_TYPES]),
                ("country", PLACES),
                ("City", PLACES),
            ]
        )
        stored_value = self.choice(values)
        display_value = self.choice(values)
        return dict(
            label_id=label_id,
            field_name=field,
            stored_value=stored_value,
            display_value=display_value,
        )

    def review(self, review_id):
        first_idx = self.randrange(8, 21)
        a_id, b_id = self.sample(
            [IDS[first_idx], IDS[first_idx + self.sometimes(1, 0, -2)]], 2
        )
        decision = dict(
            same_artist=self.choice([True, True, False, None]),
            reviewed_at=at(self.choice(HOUR_OFFSETS[:5])),
        )
        return dict(review_id=review_id, a_id=a_id, b_id=b_id, **decision)

    def line_item(self):
        supplier_key = self.sometimes(self.randrange(9))
        line_number = self.sometimes(self.randint(1, 4))
        return dict(
            l_orderkey=self.randrange(20),
            l_suppkey=supplier_key,
            l_linenumber=line_number,
        )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    factory = _RandomRowFactory(seed)
    release_keys = [
        (owner_id, 2 * n) for owner_id in IDS[3:] for n in range(factory.randint(0, 4))
    ]
    release_keys += [(IDS[2], n * n * 40) for n in range(115)]
    guests_by_host = {"twin1": IDS[2:8], "twin2": [*IDS[3:8], "twin1"]}
    shared_guest_releases = [
        release(host, 0, "Friends", track(*guests))
        for host, guests in guests_by_host.items()
    ]
    return {
        "artists": [artist(artist_id, *factory.profile()) for artist_id in KNOWN_IDS]
        + list(map(artist, guests_by_host)),
        "releases": factory.with_repeats(
            [factory.release(*key) for key in release_keys]
        )
        + shared_guest_releases,
        "search_responses": factory.with_repeats(
            [factory.search(n) for n in range(120)]
        ),
        "release_pages": factory.with_repeats([factory.page(n) for n in range(80)]),
        "hit_reviews": [
            dict(search_id=n, artist_id=factory.sometimes(factory.choice(IDS)))
            for n in range(0, 140, 2)
        ],
        "charts": [factory.chart(n) for n in range(36)],
        "matrix_rows": factory.with_repeats(
            [row for n in range(40) for row in factory.matrix(n)]
        ),
        "saved_networks": factory.with_repeats([factory.save(n) for n in range(60)]),
        "focus_requests": factory.with_repeats(
            [factory.request(n) for n in range(150)]
        ),
        "display_labels": [factory.label(n) for n in range(50)],
        "supplier": [
            dict(s_suppkey=n, s_name=factory.sometimes(f"Supplier {n}"))
            for n in range(7)
        ],
        "lineitem": factory.with_repeats([factory.line_item() for _ in range(90)]),
        "imported_artists": [
            artist(artist_id, *factory.profile()) for artist_id in IDS[17:21]
        ],
        "imported_releases": factory.with_repeats(
            [factory.release(owner_id, n) for owner_id in IDS[17:] for n in range(4)]
        ),
        "duplicate_reviews": [factory.review(n) for n in range(40)],
    }


def make_edge_case_graph_tables() -> dict[str, list[dict]]:
    """Build tables for a graph with a path, a directed ring, linked cycles, a clique, a star and isolated nodes."""
    rng = Random(1)
    ids = [f"id{n:02}" for n in range(56)]
    rng.shuffle(ids)
    chain = ids[:11]
    ring = ids[11:29]
    clique = ids[29:34]
    star = ids[34:40]
    cycles = ids[40:49]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *combinations(clique, 2),
        (clique[0], star[1]),
    ]
    edges += [(star[0], leaf) for leaf in star[1:]] + [
        (ids[49], ids[50]),
        (ids[51], ids[52]),
        (ids[52], ids[51]),
    ]
    edges += [*pairwise(cycles), *[(cycles[n + 2], cycles[n]) for n in (0, 3, 6)]]
    tables = make_network_tables(
        ids,
        {edge: rng.choice([1, 1, 2, 3]) for edge in edges} | {(chain[0], chain[1]): 20},
    )
    tables["releases"] += [
        release(ids[55], 0, "Alone", track(ids[55], "stranger", None)),
        *tables["releases"][:9],
    ]
    return tables
