"""A small synthetic registry dataset with frequent key collisions and edge cases.

Values are sampled from small pools of valid and deliberately malformed strings to exercise nearly every rule,
tie-break and null path. The data is skewed: one hot key of each kind accounts for about a third of its table.
"""

import random
from datetime import datetime, timedelta

from firmlake.sources.schemas import SCHEMAS
from tests.support.archives import (
    FIELD_COUNTS,
    format_record_line,
    get_target_table,
    make_zip,
)
from tests.support.graphs import make_company_partner

DIMENSIONS = [
    {"token": "PAISCSV", "dim": "DIM_REG_PAIS"},
    {"token": "SIMPLES", "dim": "DIM_REG_SIMPLES_NACIONAL"},
    {"token": "QUALSCSV", "dim": "DIM_REG_QUALI_SOCIOS"},
]

COMPANIES = [f"{number:08d}" for number in range(70)] + ["", "1234", "A000000😀"]
DATES = [
    *(
        "19991231",
        "20160229",
        "20170228",
        "20170301",
        "20190228",
        "20190615",
        "20200229",
        "20200614",
        "20200615",
    ),
    *(
        "20201231",
        "20210101",
        "20221231",
        "20230101",
        "20231231",
        "20240101",
        "20991231",
    ),
    *(
        None,
        "",
        "0",
        "00000000",
        "00000101",
        "20230229",
        "2020-01-01",
        "20200101\n",
        " 20200101",
        "٢٠٢٠٠١٠١",
    ),
]
ACTIVITIES = [
    "4711301",
    "4711301",
    "4712100",
    "0111301",
    "5611201",
    " 5611201 ",
    "471130",
    "4711301\n",
    "",
]
NAMES = [
    "PADARIA SÃO JOÃO",
    "Padaria São João ",
    "PADARIA SAO JOAOS",
    "PADARIA SAO JOSE",
    "AB",
    "ABC",
    "****",
]
VALUE_POOLS = {
    "cnpj_ordem": ["0001"] * 4 + ["0002", "0003", "0004", "1"],
    "cnpj_dv": [None, "9", "91", "36", "80", "72"],
    "identificador": ["1", "1", "2", "2", " 1", None],
    "nome_fantasia": [*NAMES, None, "", "  "],
    "situacao_cadastral": ["02"] * 5 + ["08"] * 3 + ["01", "03", "2", "", None],
    "cod_motivo_situacao_cadastral": ["00", "01", "99", "", None],
    "cod_cnae_fiscal_principal": [*ACTIVITIES, None],
    "logradouro": ["DA AÇÃO", " da  acao", "DA-AÇÃO.", "SETE", "--", "", None],
    "numero": ["7", "007", "70", "0", "S/N", "7 ", "7\n", "", None],
    "cep": ["01001000", "1001000", None],
    "uf": ["AA", "AA", "BB", "CC", "aa", "AA\n", "", None],
    "municipio": ["0001"] * 4 + ["0002", "0003", "0009", "1", "EX", "", None],
    "ddd_1": ["11", "11", "1", None],
    "telefone_1": ["12345678", "912345678", "00000000", "1234567", None],
    "ddd_2": ["11", None],
    "telefone_2": ["12345678", None],
    "correio_eletronico": ["a@b.example", " A@B.EXAMPLE ", "c@d.example", "none", None],
    "razao_social_nome_empresarial": ["ALFA LTDA", "BETA; S.A.", None],
    "natureza_juridica": [
        "1015",
        "3999",
        "2135",
        "2135",
        "2062",
        "2062",
        "2062",
        " 2135",
        "",
        None,
    ],
    "capital_social": [
        "0,00",
        "1500",
        "15000,50",
        "9999999999999999,99",
        "99999999999999999",
        "1.000,00",
        "1,5",
        None,
    ],
    "porte_da_empresa": ["0", "1", "2", "3", "4", "5", "5", "5", "01", "", None],
    "opcao_simples": ["S", "N", "s", "", None],
    "opcao_mei": ["S", "S", "N", "s", None],
    "cod_identificador_socio": ["1", "2", "2", "2", "2", "3", None],
    "nome_socio": ["ANA LIMA"] * 5
    + ["BIA, A FILHA", "CAIO", "DORA", "Ana Lima", "Ａ", "😀", "", None],
    "cod_pais": ["105", "249", "", None],
}
DOCUMENTS = ["***111111**"] * 4 + [
    "***222222**",
    "***333333**",
    "***000000**",
    "",
    None,
]
MUNICIPALITIES = [("0001", "UM"), ("0002", None), ("", "VAZIO")]
CROSSWALK = [
    ("0001", "2"),
    ("0001", "1"),
    ("0003", None),
    ("0003", None),
    (None, "4"),
    (None, "4"),
]
FILE_NAMES = [
    None,
    "REG_EMPRESAS_0.zip",
    "REG_ESTAB_0.zip",
    "REG_SOCIOS_1.zip",
    "DIM_REG_PAIS.zip",
]
START = datetime(2024, 1, 1)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for each table, keyed by table name."""
    rng = random.Random(seed)

    def make_row(table: str, hot_key: str | None = None) -> dict:
        pools = {
            name: DATES if name.startswith("dt_") else VALUE_POOLS.get(name, [None])
            for name in SCHEMAS[table].names
        }
        values = {name: rng.choice(pool) for name, pool in pools.items()}
        values["cnpj_basico"] = (
            hot_key if hot_key and rng.random() < 1 / 3 else rng.choice(COMPANIES)
        )
        if "cod_cnae_fiscal_secundaria" in values and rng.random() < 0.7:
            values["cod_cnae_fiscal_secundaria"] = ",".join(
                rng.choices(ACTIVITIES, k=rng.randrange(5))
            )
        if table == "socios":
            is_company = values["cod_identificador_socio"] == "1"
            values["cnpj_cpf_socio"] = (
                rng.choice(COMPANIES) + "000191"
                if is_company
                else rng.choice(DOCUMENTS)
            )
        return values

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 8)

    def make_update(update_id: int) -> dict:
        changed_at = START + timedelta(
            days=rng.choice([0, 30, 31, 59, 60, 61, 200]),
            seconds=rng.choice([0, 86399]),
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(90),
            ]
        )
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        return (
            make_row("estab_updates", hot_key="00000001")
            | timestamps
            | {"update_id": update_id, "removed": rng.random() < 0.2}
        )

    establishments = [
        make_row("estabelecimentos", hot_key="00000001") for _ in range(300)
    ]
    unfit_status_rows = [
        make_row("estabelecimentos")
        | {"identificador": "1", "situacao_cadastral": "04"}
        for _ in range(3)
    ]
    same_market_fields = {
        "identificador": "1",
        "municipio": "0002",
        "cod_cnae_fiscal_principal": "5611201",
    }
    competitors = [
        make_row("estabelecimentos", hot_key="00000001") | same_market_fields
        for _ in range(80)
    ]
    ownership_cycles = [
        make_company_partner(*pair)
        for pair in [(2, 3), (3, 4), (4, 2), (4, 5), (5, 4), (5, 6), (6, 6)]
    ]
    unchanged_updates = [
        make_update(1000 + index) | existing
        for index, existing in enumerate(establishments[:20])
    ]
    return {
        "estabelecimentos": with_duplicates(
            establishments + unfit_status_rows + competitors
        ),
        "empresas": with_duplicates([make_row("empresas") for _ in range(90)]),
        "socios": with_duplicates(
            [make_row("socios", hot_key="00000001") for _ in range(350)]
            + ownership_cycles
        ),
        "simples": with_duplicates([make_row("simples") for _ in range(90)]),
        "estab_updates": with_duplicates(
            [*map(make_update, range(250)), *unchanged_updates]
        ),
        "municipios": [
            {"cod": code, "descricao": name} for code, name in MUNICIPALITIES
        ],
        "mun_ibge": [
            {"cd_reg": code, "cd7_ibge": ibge_code} for code, ibge_code in CROSSWALK
        ],
        "codigos": [
            {
                "cod": code,
                "lista": list_name,
                "descricao": None if code == "4712100" else f"{list_name} {code}",
            }
            for list_name in ("cnae", "motivo", "pais")
            for code in ("4711301", "4712100", "5611201", "01", "105")
        ],
        "dim_map": DIMENSIONS,
        "landing_runs": [_make_run(rng, run_id) for run_id in range(60)],
        "landing_files": with_duplicates(
            [_make_listing_entry(rng) for _ in range(900)]
        ),
        "landed_archives": [_make_archive(rng, archive_id) for archive_id in range(50)],
    }


def page(release_date: str | None, *hrefs: str) -> str:
    """Build the HTML of a publication page with an optional release date and the given download links."""
    label = (
        ""
        if release_date is None
        else f"<div>Data da última extração: {release_date}</div>"
    )
    return label + "".join(
        f'<a class="external-link" href="{href}">baixar</a>' for href in hrefs
    )


def _make_run(rng: random.Random, run_id: int) -> dict:
    file_tokens = [
        "EMPRE",
        "ESTABE",
        "SOCIO",
        "SOCIO.EMPRE",
        "PAISCSV",
        "PAISCSV.SIMPLES",
        "SOCIO.QUALSCSV",
        "empre",
    ]
    sampled_tokens = rng.choices(file_tokens, k=rng.randrange(14))
    hrefs = [
        f"https://files.example/{rng.randrange(3)}.{token}.zip"
        for token in sampled_tokens
    ]
    html = page(
        rng.choice(
            [
                "05/01/2024",
                "05/01/2024",
                "31/01/2023",
                "31/02/2024",
                "5/1/2024",
                "",
                None,
            ]
        ),
        *hrefs,
    )
    return {
        "run_id": run_id,
        "started_at": START + timedelta(rng.randrange(8)),
        "arquivo": rng.choice(
            [
                "*",
                "*",
                "socios, pais",
                "Estabelecimentos",
                "\testab\n",
                "x,",
                "",
                "_",
                "%",
                None,
            ]
        ),
        "exec_manual": rng.choice(["0", "0", "1", " 1", None]),
        "html": html if run_id % 15 else None,
    }


def _make_listing_entry(rng: random.Random) -> dict:
    folders = [
        "Empresas",
        "Estabelecimento",
        "Socios",
        "Dimensoes",
        "socios",
        "Simples",
        "RAW2",
        "",
    ]
    return {
        "run_id": 7 if rng.random() < 1 / 3 else rng.randrange(3, 65),
        "dir_path": rng.choice(
            [*(f"/lake//RAW/{folder}/" for folder in folders), "Socios", "/RAW/Socios"]
        ),
        "file_name": rng.choice(FILE_NAMES),
        "size_bytes": rng.choice(
            [None, 0, -2048, 128, 384, 1048575, 1048576, 5_000_000_000]
        ),
        "modified_at": rng.choice(
            [
                None,
                datetime(2023, 12, 20),
                datetime(2024, 1, 4, 23, 59),
                datetime(2024, 1, 5),
            ]
        ),
    }


def _make_archive(rng: random.Random, archive_id: int) -> dict:
    archive = {
        "archive_id": archive_id,
        "folder": rng.choice(
            ["Empresas", "Estabelecimento", "Socios"] * 2 + ["Dimensoes", "socios"]
        ),
        "file_name": rng.choice(["a.zip", "DIM_REG_SIMPLES_NACIONAL.zip"]),
        "landed_at": START + timedelta(rng.randrange(3)),
    }
    field_count = FIELD_COUNTS.get(get_target_table(archive), 3)

    def make_line() -> str:
        values = rng.choices(
            [None, "AÇÃO", 'a"b', '";"', "x\\", " a,b ", "\x85", "c\rd"],
            k=field_count - 1,
        )
        valid = format_record_line(
            rng.choice([*COMPANIES[:12], "99999999", None]), *values
        )
        return rng.choice(
            [valid] * 6
            + [
                "",
                " ",
                valid[:-1],
                valid + ';""',
                valid + "\r",
                valid.replace(";", ";\n", 1),
            ]
        )

    def make_member() -> str:
        return rng.choice(["\n", "\r\n"]).join(
            make_line() for _ in range(rng.randrange(9))
        )

    content = make_zip(*(make_member() for _ in range(rng.randrange(4))))
    return archive | {
        "content": rng.choice([content] * 10 + [None, b"", content[:-9], b"<html>"])
    }
