"""End-to-end tests on a small synthetic market, from raw files to the hand-computed contents of both reports."""

import csv
import io
import zipfile
from decimal import Decimal
from pathlib import Path

import pytest

from quarterbook.__main__ import main
from quarterbook.plans import reloads, reports
from quarterbook.sources.store import VersionedOutput, OutputStore
from tests.builders import (
    LEDGER_HEADER,
    make_csv_bytes,
    records,
    make_workbook_bytes,
    write_tables,
    make_zip_bytes,
)
from tests.compare import assert_rows_equal, collect_rows

ACTIVE_REGISTRY_ROWS = [
    ["Registro_ANS", "CNPJ", "Razao_Social", "Modalidade", "UF"],
    ["000101", "11222333000181", "ALFA SAÚDE", "Medicina de Grupo", "SP"],
    ["000102", "11.444.777/0001-61", "BETA; ODONTO", "Cooperativa", "RJ"],
    ["000103", "11222333000180", 'GAMA "VIDA"', "Filantropia", "SP"],
]
CANCELLED_REGISTRY_ROWS = [
    ["CD_NOTA", "CNPJ", "NM_RAZAO_SOCIAL", "MODALIDADE", "UF"],
    [" 000101", "11222333000181", "ALFA ANTIGA", "Medicina de Grupo", "MG"],
    ["000104", "00000001000136", "DELTA PLANOS", "Autogestão", "NA"],
]
Q1_LEDGER_ROWS = [
    LEDGER_HEADER,
    ["000101", "41", "EVENTOS INDENIZÁVEIS", "1.000,00"],
    ["000101", "411", "Eventos conhecidos", "1.000,00"],
    ["000101", "31", "RECEITAS", "9.999,00"],
    [" 000102 ", "41", "sinistros avisados", "500,00"],
    ["000103", "41", "EVENTOS", "-100,00"],
    ["000104", "41", "EVENTOS", "300,00"],
]
Q2_LEDGER_ROWS = [
    ["saldo_final", "Descrição", "CD_CONTA", " REG_ANS"],
    ["2.500,00", "EVENTOS", "41", "000101"],
    ["0,00", "EVENTOS", "41", "000102"],
    ["abc", "EVENTOS", "411", "000102"],
    ["50,00", "EVENTOS", "41", "000103"],
    ["-50,00", "EVENTOS", "411", "000103"],
    ["70,00", "EVENTOS", "41", "999998"],
]
Q3_LEDGER_ROWS = [
    LEDGER_HEADER,
    ["000101", "41", "EVENTOS", "3.000,00"],
    ["000102", "41", "EVENTOS", 1250.5],
    ["000103", "41", "EVENTOS", "4.00"],
    ["000104", "41", None, "10,00"],
    [None, "41", "EVENTOS", "30,00"],
]
REGISTRY_FILES = {
    "Relatorio_cadop.csv": make_csv_bytes(ACTIVE_REGISTRY_ROWS),
    "Relatorio_cadop_canceladas.csv": make_csv_bytes(
        CANCELLED_REGISTRY_ROWS, "latin-1"
    ),
}
ARCHIVES = {
    "1T2025.zip": make_zip_bytes(
        {"a.csv": make_csv_bytes(Q1_LEDGER_ROWS), "notes.pdf": "%PDF"}
    ),
    "2T2025.zip": make_zip_bytes(
        {
            "a.txt": make_csv_bytes(Q2_LEDGER_ROWS, "latin-1"),
            "b.csv": make_csv_bytes([row[1:] for row in Q2_LEDGER_ROWS]),
        }
    ),
    "3T2025.zip": make_zip_bytes({"a.xlsx": make_workbook_bytes(Q3_LEDGER_ROWS)}),
}

EXPECTED_CONSOLIDATED_CSV = """\
"CNPJ";"RazaoSocial";"RegistroANS";"Modalidade";"UF";"Trimestre";"Ano";"ValorDespesas";\
"CNPJ_Valido";"RazaoSocial_Valida";"Valor_Valido";"Registro_Conforme"
"11222333000181";"ALFA SAÚDE";"000101";"Medicina de Grupo";"SP";"1";"2025";"2000.00";"True";"True";"True";"True"
"11.444.777/0001-61";"BETA; ODONTO";"000102";"Cooperativa";"RJ";"1";"2025";"500.00";"True";"True";"True";"True"
"00000001000136";"DELTA PLANOS";"000104";"Autogestão";"XX";"1";"2025";"300.00";"True";"True";"True";"True"
"11222333000180";"GAMA ""VIDA""\";"000103";"Filantropia";"SP";"1";"2025";"-100.00";"False";"True";"False";"False"
"11222333000181";"ALFA SAÚDE";"000101";"Medicina de Grupo";"SP";"2";"2025";"2500.00";"True";"True";"True";"True"
"11222333000180";"GAMA ""VIDA""\";"000103";"Filantropia";"SP";"2";"2025";"0.00";"False";"True";"False";"False"
"NAO_ENCONTRADO";"OPERADORA_NAO_IDENTIFICADA";"999998";"DESCONHECIDA";"XX";"2";"2025";"70.00";\
"False";"True";"True";"False"
"11222333000181";"ALFA SAÚDE";"000101";"Medicina de Grupo";"SP";"3";"2025";"3000.00";"True";"True";"True";"True"
"11.444.777/0001-61";"BETA; ODONTO";"000102";"Cooperativa";"RJ";"3";"2025";"1250.50";"True";"True";"True";"True"
"11222333000180";"GAMA ""VIDA""\";"000103";"Filantropia";"SP";"3";"2025";"400.00";"False";"True";"True";"False"
"NAO_ENCONTRADO";"OPERADORA_NAO_IDENTIFICADA";"";"DESCONHECIDA";"XX";"3";"2025";"30.00";"False";"True";"True";"False"
"""
EXPECTED_SUMMARY_CSV = """\
\N{BYTE ORDER MARK}RazaoSocial;UF;ValorTotal;MediaTrimestral;DesvioPadrao
ALFA SAÚDE;SP;7500,00;2500,00;500,00
"BETA; ODONTO";RJ;1750,50;875,25;530,683639
DELTA PLANOS;XX;300,00;300,00;0,00
"GAMA ""VIDA""\";SP;300,00;100,00;264,575131
OPERADORA_NAO_IDENTIFICADA;XX;100,00;50,00;28,284271
"""


def write_landed_files(folder: Path, files: dict[str, bytes]) -> str:
    (folder / "raw").mkdir(parents=True)
    for name, content in files.items():
        (folder / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "raw" / name).write_bytes(content)
    return str(folder)


def read_published_texts(report: VersionedOutput) -> list[str]:
    """Return the text of the single CSV member of each published archive, ordered by archive name."""
    (folder,) = (Path(path.removeprefix("file:")) for path in report.current_folders())
    archive_paths = sorted(
        path for path in folder.iterdir() if path.name[0] not in "._"
    )
    assert [path.name for path in archive_paths] == report.manifest()["archives"]
    texts = []
    for path in archive_paths:
        with zipfile.ZipFile(path) as archive:
            (member,) = archive.infolist()
            assert (
                member.filename.endswith(".csv")
                and member.compress_type == zipfile.ZIP_DEFLATED
            )
            texts.append(archive.read(member).decode())
    return texts


@pytest.fixture
def published(spark, tmp_path) -> OutputStore:
    store = OutputStore(spark, str(tmp_path / "new folder" / "out"))
    main(
        [
            "landed_files_to_reports",
            "--input",
            write_landed_files(tmp_path, REGISTRY_FILES | ARCHIVES),
            "--output",
            store.path,
        ]
    )
    return store


@pytest.mark.parametrize(
    "files", [REGISTRY_FILES, ARCHIVES], ids=["no claims", "no registry"]
)
def test_incomplete_input_publishes_no_reports(spark, tmp_path, store, files):
    input_dir = write_tables(
        tmp_path, landed_files=records("file_path file_bytes", *files.items())
    )
    assert reports.landed_files_to_reports(spark, input_dir, store.path).isEmpty()
    assert not list(Path(store.path).rglob("*.zip"))


def test_serving_tables_are_updated_atomically(
    spark, tmp_path, store, stop_before_publishing
):
    def load_delivery(delivery_id: int, archive: bytes):
        (folder := tmp_path / "deliveries" / str(delivery_id)).mkdir(parents=True)
        (folder / "report.zip").write_bytes(archive)
        return reloads.serving_refresh(spark, str(tmp_path), store.path)

    load_delivery(
        1,
        make_zip_bytes(
            {"a.csv": "".join(EXPECTED_CONSOLIDATED_CSV.splitlines(keepends=True)[:3])}
        ),
    )
    with stop_before_publishing("served"):
        load_delivery(2, make_zip_bytes({"a.csv": EXPECTED_CONSOLIDATED_CSV}))
    assert [
        store.table_set("served").read(name).count()
        for name in ("expenses", "entities")
    ] == [2, 2]
    full_totals = (11, Decimal("9950.50"), 5)
    history_df = load_delivery(10, b"")
    assert_rows_equal(
        history_df,
        [
            (1, "loaded", 2, Decimal("2500.00"), 2),
            (2, "loaded", *full_totals),
            (10, "failed", *full_totals),
        ],
    )
    assert (
        "10/report.zip"
        in store.table("refresh_log").read().filter("status = 'failed'").first().error
    )


def test_validation_stores_every_row_unchanged(spark, odd_dir, store, caplog):
    flags_df = reports.conformity_flags(spark, odd_dir, store.path)
    input_df = spark.read.parquet(f"{odd_dir}/report_rows.parquet")
    assert_rows_equal(
        store.table("flagged_report").read().select(input_df.columns),
        collect_rows(input_df),
    )
    assert (
        f"{flags_df.filter('NOT registro_conforme').count()} of {input_df.count()} rows"
        in caplog.text
    )
