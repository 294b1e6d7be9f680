"""Small synthetic tables sampled from short lists of edge-case values, so ties, nulls and duplicates are common.

The mojibake and corrupt files are intentional.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import (
    LEDGER_HEADER,
    DEFAULT_TIMESTAMP,
    fill_defaults,
    make_csv_bytes,
    make_listing_html,
    make_workbook_bytes,
    make_zip_bytes,
)

KEYS = [
    "001",
    "001",
    "001",
    " 001\t",
    "1",
    "002",
    "\xa0002",
    "003",
    "04",
    "5",
    "6",
    "7",
    "X9",
    "",
    "0",
    "9" * 19,
    None,
]
TAX_IDS = [
    "11222333000181",
    "11.222.333/0001-81",
    "11222333000262",
    "11222333000180",
    "00000001000136",
    "00000000000000",
    "123",
    "",
    "NAO_ENCONTRADO",
    None,
]
NAMES = [
    "ALFA SAÚDE",
    "alfa  saúde ",
    "ALFA SAÚDE SA",
    "BETA; ODONTO",
    '"GAMA"\nVIDA',
    "Zeta",
    "Ábaco",
    "😀 PLANOS",
    "ＡＬＦＡ",
    "AAA",
    "AAAA",
    "NA",
    " ",
    "",
    "W" * 256,
    None,
]
TYPES = [
    "Cooperativa",
    "Cooperativa",
    "Filantropia",
    "DESCONHECIDA",
    "",
    "M" * 101,
    None,
]
STATES = ["SP", "SP", "sp", "RJ", "MG", "BA", "NA", "XX", "SPX", "", None]
DAYS = [
    "2019-06-30",
    "30/06/2019",
    "2024-03-31",
    "01/04/2024",
    "2024-07-01",
    "2025-01-01",
    "2023-02-29",
    "2024-1-1",
    " 2024-01-01",
    "2024-01-01\n",
    "",
    None,
]
ARCHIVES = [
    "1T2024.zip",
    "1T2024.zip",
    "1t2024_b.zip",
    "2024-2t.zip",
    "3T2024.zip",
    "4T2024.zip",
    "20250117_3T2024.zip",
    "2025_2_trim.zip",
    "4trim.zip",
]
ACCOUNTS = [
    "4",
    "41",
    " 41",
    "411",
    "4111",
    "411101",
    "4112",
    "412",
    "46",
    "3",
    "31",
    "311",
    "1",
    "25",
    "",
    None,
]
DESCRIPTIONS = [
    "EVENTOS",
    "eventos  conhecidos",
    "Sinistros\na pagar",
    "PROVISÃ\x83O DE EVENTO",
    "PROVISÃO DE EVENTO",
    "RECEITAS",
    "Ã§ ☂",
    "",
    None,
]
BALANCES = [
    "1.000,00",
    "1.000,00",
    "500",
    "-500,00",
    " 2,345 ",
    "-2,345",
    "0,00",
    "0,004",
    "1234.56",
    "1,7E5",
    "+,5",
    "1e-9",
    "9.999.999.999.999.999,99",
    "9.999.999.999.999.999,995",
    "R$ 1,00",
    "1,2,3",
    "NaN",
    "inf",
    "-",
    "",
    None,
]
REPORT_AMOUNTS = [
    "100.0",
    "100.0",
    "-100",
    "0.005",
    "0.004",
    "-0.001",
    "12,5",
    " 7.10 ",
    "1e3",
    "1234567.891",
    "9999999999999.995",
    "1" + "0" * 16,
    "n/d",
    "",
    None,
]
FACT_AMOUNTS = [
    "100",
    "100",
    "200",
    "200.01",
    "300",
    "150",
    "0.01",
    "0",
    "-100",
    "9999999999999.99",
]
TERMS = [
    "alfa",
    "SAÚDE",
    "saude",
    "^a",
    "1122",
    ".",
    "a|z",
    "nao_",
    "(",
    "*a",
    "'",
    "{entries}",
    ":p0",
    "\\d{14}",
    "",
    None,
]
PAGE_NUMBERS = [1, 1, 2, 3, 0, -1, 101, 2**31 - 1, None]


def _generate_files_and_pages(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def generate_rows(*pools: list) -> list[list]:
        return [[rng.choice(pool) for pool in pools] for _ in range(rng.randrange(12))]

    def generate_ledger_member() -> tuple[str, bytes]:
        rows = generate_rows(KEYS, ACCOUNTS, DESCRIPTIONS[:6], BALANCES)
        header = rng.choice(
            [
                LEDGER_HEADER,
                [" reg_ans", "cd_conta", "Descrição", "SALDO_FINAL "],
                list("ABCD"),
            ]
        )
        csv_bytes = make_csv_bytes(
            [header, *rows], rng.choice(["utf-8", "utf-8-sig", "latin-1"])
        )
        malformed_csv = rng.choice(
            [b"", csv_bytes + b'"open', csv_bytes + b"1;2;3;4;5"]
        )
        return rng.choice(
            [
                ("a.csv", csv_bytes),
                ("d/b.TXT", csv_bytes + b"001;41\n\n"),
                ("c.xlsx", make_workbook_bytes([header, *rows])),
                ("e.csv", malformed_csv),
                ("f.pdf", b"%PDF"),
                ("d/", b""),
            ]
        )

    files, pages = [], []
    for host in ("a", "b", "c", "d"):
        portal = f"https://{host}.example/"
        contents = {
            name: make_zip_bytes(
                dict(generate_ledger_member() for _ in range(rng.randrange(5)))
            )
            for name in ARCHIVES
        }
        contents[rng.choice(ARCHIVES)] = contents["1T2024.zip"][:-9]
        for name in (
            "Relatorio_cadop.csv",
            "Relatorio_cadop_canceladas.csv",
            "CADOP.XLSX",
        ):
            header = [
                rng.choice(["Registro_ANS", " cd_nota", "ID"]),
                "CNPJ",
                "NM_RAZAO_SOCIAL",
                "UF",
                "Razao_Social",
            ]
            rows = [header, *generate_rows(KEYS, TAX_IDS, NAMES, STATES, NAMES)]
            contents[name] = (
                make_workbook_bytes(rows)
                if name.endswith("XLSX")
                else make_csv_bytes(rows)
            )
        files += [
            {"portal": portal, "file_path": f"raw/{host}/{name}", "file_bytes": data}
            for name, data in contents.items()
            if rng.random() < 0.85
        ]
        external_url = "https://b.example/demonstracoes_contabeis?x"
        hrefs = [
            *contents,
            "2T2023.ZIP",
            "old/relatorio_cadop.pdf",
            "../",
            "",
            external_url,
        ]
        directories = {
            "": [
                "demonstracoes_contabeis",
                "operadoras_de_plano_de_saude_ativas/#top",
                "https://a.example/",
            ],
            "demonstracoes_contabeis/": ["2023/", "/2024/", "2024", "2025/", "20245/"],
            "operadoras_de_plano_de_saude_ativas/": hrefs,
            "operadoras_de_plano_de_saude_canceladas/": hrefs,
        } | {f"demonstracoes_contabeis/{year}/": hrefs for year in (2022, 2023, 2024)}
        for directory, pool in directories.items():
            html = (
                make_listing_html(*rng.choices(pool, k=rng.randrange(2, 9)))
                if rng.random() < 0.9
                else None
            )
            pages.append({"portal": portal, "url": portal + directory, "html": html})
    return files, pages


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **pools: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    attributes = {
        "cnpj": TAX_IDS,
        "razao_social": NAMES,
        "modalidade": TYPES,
        "uf": STATES,
    }
    timestamps = [
        DEFAULT_TIMESTAMP + timedelta(hours=hours) for hours in (0, 0, 12, 200, -9000)
    ]
    lines = generate_rows(
        900,
        archive_name=ARCHIVES,
        member_name=["a.csv", "B.csv"],
        landed_at=timestamps,
        data_ref=DAYS,
        reg_ans=[*KEYS, "0003", "888"],
        cd_conta_contabil=ACCOUNTS,
        descricao=DESCRIPTIONS,
        vl_saldo_inicial=BALANCES,
        vl_saldo_final=BALANCES,
    )
    lines = [line | {"row_pos": row_pos} for row_pos, line in enumerate(lines, 1)]
    lines += [
        line | {"landed_at": rng.choice(timestamps)} for line in rng.sample(lines, 90)
    ]
    files, pages = _generate_files_and_pages(rng)
    tables = {
        "ledger_lines": lines,
        "registry_rows": generate_rows(
            30,
            file_rank=[0, 1],
            registro_operadora=KEYS,
            regiao_de_comercializacao=["1", "2", "6", "7", " 1", None],
            data_registro_ans=DAYS,
            data_descredenciamento=DAYS,
            **attributes,
        ),
        "landed_files": files,
        "listing_pages": pages,
        "entity_dim": [
            row | {"registro_ans": key}
            for key, row in enumerate(generate_rows(40, **attributes))
        ],
        "expense_facts": generate_rows(
            700,
            registro_ans=[1] * 20 + list(range(44)),
            ano=[2021, 2023, 2024],
            trimestre=[1, 2, 3, 4],
            valor_despesas=[Decimal(amount) for amount in FACT_AMOUNTS],
        ),
        "report_rows": generate_rows(
            500,
            registro_ans=KEYS,
            ano=["2023", "2023", " 02024", "32767", "32768", "2023/1", None],
            trimestre=["1", "2", "04", "4", "0", "5", "4T", None],
            valor_despesas=REPORT_AMOUNTS,
            **attributes | {"cnpj": TAX_IDS + ["NAO_ENCONTRADO"] * 5},
        ),
        "read_requests": generate_rows(
            500,
            endpoint=["list", "detail", "history", "stats"],
            cnpj=[*TAX_IDS, "unknown"],
            search_term=TERMS,
            page_no=PAGE_NUMBERS,
            page_size=PAGE_NUMBERS,
        ),
    }
    return {name: fill_defaults(rows) for name, rows in tables.items()}
