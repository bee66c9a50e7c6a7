"""Synthetic tables with deliberate nulls, duplicates, dangling foreign keys and malformed text.

Values are sampled from small pools so that name collisions and overlapping classes are common.
"""

import datetime
import random

from termgrid.schema import FIELD_NAMES, FIELDS, NO_ROOM_NEEDED
from tests.tables import upload_file

MAX_INT32 = 2**31 - 1

PROGRAMS = ["Física", "física", "Química", "Artes; Ofícios", "Geologia"]
SUBJECTS = [f"Cadeira {n}" for n in range(14)] + ['O "Belo"']
GROUPS = [
    "A",
    "B",
    "A, B",
    " B ,C,,C",
    "C,\tD",
    "D",
    "E,F",
    "F, 😀",
    "😀,～",
    "a",
    ",",
    "Nova",
]
SHIFTS = [f"X{n}{kind}01" for n in range(5) for kind in ("T", "TP", "PL")] + [
    "linha\nnova"
]
ROOMS = [
    "Sala 1",
    "sala 1 ",
    "Sala 2",
    "Auditório",
    "AUDITÓRIO",
    "Lab;3",
    "Sala 😀",
    "x",
    "",
]
MISSPELT_ROOMS = [
    "Sala1",
    "Sala 12",
    "Auditório",
    "Auditorio",
    "Sala\xa02",
    "Sala",
    " ",
    "Ginásio",
]
FEATURES = ["Projetor", "projetor", "Quadro", "Ecrã", "", "Forno"]
ITEMS = [
    *FEATURES,
    " Projetor ",
    "\tQuadro",
    "Ecrã\xa0",
    "\N{BYTE ORDER MARK}Forno",
    "Piano",
    "  ",
]
DAYS = ["Seg", "Ter", "Sáb", "Sab", "Dom"]
TIMES = [
    "8:00:00",
    "08:00:00",
    "9:15:00",
    "09:30:00",
    "10:00:01",
    "11:00:00",
    "21:45:00",
]
LOOSE_TIMES = ["8:00", "7:30", "23:59:59", "0:00", "22:00"]
BAD_TIMES = ["24:00:00", "9h30", "", " 08:00:00", "08:00:00\n", "8:60:00", "٠٨:00:00"]
DATES = [
    "6/10/2025",
    "06/10/2025",
    "13/10/2025",
    "20/10/2025",
    "3/11/2025",
    "11/10/2025",
]
BAD_DATES = [
    "31/02/2026",
    "2025-10-06",
    "a definir",
    "6/10/25",
    "06/10/2025\n",
    "a/b/c",
    "1//2026",
]
LOOSE_NUMBERS = [
    "25 alunos",
    " 25",
    "\xa0+7",
    "025",
    "25.9",
    "n/d",
    "",
    "99999999999",
    "-",
    "0",
]


def make_edge_case_tables(seed):
    """Generate all input tables as keyword arguments for ``write_tables``."""
    rng = random.Random(seed)

    def sample(common, rare=(None,), rare_prob=0.08):
        return rng.choice(list(rare) if rng.random() < rare_prob else list(common))

    def make_feature_list():
        return sample(
            [",".join(rng.choices(ITEMS, k=rng.randint(1, 3)))], [None, ""], 0.4
        )

    def make_row(error_rate):
        shift_idx = rng.randrange(len(SHIFTS))
        return {
            "curso": sample([PROGRAMS[shift_idx % 5]], [None, "", *PROGRAMS]),
            "unidade_execucao": sample(
                [SUBJECTS[shift_idx % 15]], [None, "", *SUBJECTS]
            ),
            "turno": sample([SHIFTS[shift_idx]], [None, ""]),
            "turma": sample([GROUPS[shift_idx % 12]], [None, "", *GROUPS]),
            "inscritos_no_turno": sample(
                [10 * shift_idx], [None, 0, -3, 25, MAX_INT32]
            ),
            "dia_da_semana": sample(DAYS, [None, "", "seg"]),
            "inicio": sample(
                [sample(TIMES[:4], [None, *LOOSE_TIMES])], BAD_TIMES, error_rate
            ),
            "fim": sample(
                [sample(TIMES[3:], [None, *LOOSE_TIMES])], BAD_TIMES, error_rate
            ),
            "dia": sample([sample(DATES, [None, ""])], BAD_DATES, error_rate),
            "caracteristicas_pedidas": make_feature_list(),
            "sala_aula": sample(
                ROOMS[:3], [None, NO_ROOM_NEEDED, *ROOMS, *MISSPELT_ROOMS], 0.4
            ),
            "lotacao": sample([20, 30, 60], [None, 0, -1, -MAX_INT32 - 1]),
            "caracteristicas_reais": make_feature_list(),
        }

    def make_upload():
        rows = [make_row(0.02) for _ in range(rng.randint(0, 5))]
        content = upload_file(rows, line_end=sample(["\n", "\r\n"], rare_prob=0))
        reordered = upload_file(
            rows, ";".join(f.header for f in FIELDS[::-1]), FIELD_NAMES[::-1]
        )
        corrupted = [
            None,
            b"",
            content + b"\n",
            content + b'"',
            content + b"\xe9",
            reordered,
            b"same",
        ]
        return sample(
            [content, content.rstrip(b"\r\n"), b"\xef\xbb\xbf" + content],
            corrupted,
            0.3,
        )

    # Use sparse and negative IDs to cross every partition boundary.
    loaded_ids = [-70_000, 1, 2, 3, 65_535, 65_536, 5_000_000_000]
    staged_ids = [-5, *range(100, 108), 65_540, 200_000, 200_001, 7_000_000_000]
    statuses = ["processed"] * 6 + ["error", None, "Processed"]
    versions = [(v, s) for v, s in zip([*loaded_ids, 4, 5], statuses)]
    versions += [(v, "processing") for v in staged_ids[1:]]
    versions += [
        (v, sample(["pending"], ["error", None]), None, make_upload())
        for v in range(300, 380)
    ]

    base_sent_at = datetime.datetime(2025, 9, 1, 23, 30, tzinfo=datetime.timezone.utc)
    batch_rows = []
    for row_id in range(400):
        raw_numbers = {
            n: rng.choice(LOOSE_NUMBERS) for n in ("inscritos_no_turno", "lotacao")
        }
        metadata = {
            "row_id": row_id,
            "version_id": 500 + row_id // 150,
            "batch_no": row_id % 150 // 6,
            "sent_at": sample([base_sent_at + datetime.timedelta(minutes=row_id)]),
        }
        batch_rows += [
            make_row(0.03) | sample([{}], [raw_numbers], 0.5) | metadata
        ] * sample([1], [2, 3], 0.2)
    rng.shuffle(batch_rows)

    staging_rows = [
        make_row(0.001) | {"version_id": v}
        for v in staged_ids
        for _ in range(rng.randint(1, 70))
    ]
    staging_rows += rng.choices(staging_rows, k=60)

    room_ids = [-1, *range(1, 90), 70_000, 70_001]
    feature_ids = [-64, 0, 1, 63, 64, 65, 129]
    monday = datetime.date(2025, 12, 29)
    schedules = [
        (
            schedule_id,
            sample([1], [*loaded_ids, 4, 5, 999], 0.6),
            sample(range(1, 41), [77]),
            sample(room_ids, [None, 555, 1, 2, 1, 2], 0.5),
            sample(range(1, 6), [None, 99]),
            sample(TIMES[:5] + LOOSE_TIMES[:2], [None, *BAD_TIMES, *LOOSE_TIMES]),
            sample(TIMES[2:6] * 4 + TIMES[6:], [None, *BAD_TIMES, *LOOSE_TIMES]),
            sample([monday + datetime.timedelta(days) for days in (0, 0, 5, 6, 7)]),
        )
        for schedule_id in range(700)
    ]
    schedules += [(700 + n, *rng.choice(schedules)[1:]) for n in range(40)]
    feature_types = ["requested", "real", "real"]
    feature_links = [
        (rng.randrange(750), sample(feature_ids, [8]), sample(feature_types, ["other"]))
        for _ in range(1500)
    ]

    return {
        "schedule_versions": versions,
        "staging_rows": [
            r | {"row_id": row_id} for row_id, r in enumerate(staging_rows)
        ],
        "batch_rows": batch_rows,
        "academic_programs": list(
            enumerate(["Física", "Química", "Química", None, "", None], 1)
        ),
        "subjects": [
            (n, sample([SUBJECTS[n % 9]]), sample([1, 2], [3, 40], 0.3))
            for n in range(1, 13)
        ],
        "class_groups": list(enumerate([*GROUPS[:-1], "A", ""], 1)),
        "shifts": [
            (
                n,
                SHIFTS[n % 7] if n < 10 else sample([f"Y{n}TP01"]),
                sample(range(1, 13), [13]),
                sample(range(1, 14), [14]),
                sample([15, 25, 45], [0, -4, MAX_INT32], 0.2),
            )
            for n in range(1, 41)
        ],
        "class_rooms": [
            (
                n,
                sample(ROOMS) if n < 14 else f"R{n}",
                sample(range(10, 60, 5), [None, 0, -MAX_INT32]),
            )
            for n in room_ids
        ],
        "weekdays": [
            (1, "Segunda-feira", "Seg"),
            (2, "Sábado", "Sáb"),
            (3, None, "Sab"),
            (4, "Sábado", "Sab"),
            (5, "sábado", None),
        ],
        "room_features": list(zip(feature_ids, [*FEATURES, "Quadro"])),
        "schedules": schedules,
        "schedule_features": feature_links,
    }
