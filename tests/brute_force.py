"""Independent pure-Python reference implementations of the file and listing jobs, for small test inputs."""

import html
import io
import re
import statistics
import zipfile
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq

from quarterbook.sources.records import NULL_VALUES

REQUIRED_COLUMNS = ["REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"]
PLACEHOLDER_VALUES = (
    "NAO_ENCONTRADO",
    "OPERADORA_NAO_IDENTIFICADA",
    "DESCONHECIDA",
    "XX",
)
REGISTRY_PAGES = [
    ("active", "operadoras_de_plano_de_saude_ativas/", "relatorio_cadop"),
    (
        "cancelled",
        "operadoras_de_plano_de_saude_canceladas/",
        "relatorio_cadop_canceladas",
    ),
]


def read(input_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def get_file_name(file: dict) -> str:
    return file["file_path"].split("/")[-1]


def parse_period_parts(file: dict) -> list[int | None]:
    matches = (
        re.search(pattern, get_file_name(file))
        for pattern in ("(20[0-9][0-9])", "([1-4])[tT]")
    )
    return [match and int(match[1]) for match in matches]


def period_of(file: dict) -> tuple[int, int] | None:
    year = re.search(r"20\d\d", get_file_name(file))
    quarter = re.search("[1-4](?=[tT])", get_file_name(file))
    return year and quarter and (int(year[0]), int(quarter[0]))


def parse_amount(text: str | None) -> Decimal | None:
    normalized = (text or "").replace(".", "").replace(",", ".").strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", normalized):
        return None
    amount = Decimal(normalized).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    return amount if abs(amount) < 10**16 else None


def parse_date_ordinal(text: str | None) -> int:
    """Return the ordinal of a ``DD/MM/YYYY`` or ``YYYY-MM-DD`` date, or 0 for any other value."""
    iso_date = re.sub(r"^(\d\d)/(\d\d)/(\d{4})\Z", r"\3-\2-\1", text or "")
    try:
        return (
            date.fromisoformat(iso_date).toordinal()
            if re.fullmatch(r"\d{4}-\d\d-\d\d", iso_date)
            else 0
        )
    except ValueError:
        return 0


def is_valid_tax_id(text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if len(digits) != 14 or len(set(digits)) == 1:
        return False
    remainders = [
        sum(digit * (2 + i % 8) for i, digit in enumerate(digits[:end][::-1])) % 11
        for end in (12, 13)
    ]
    return digits[12:] == [
        0 if remainder < 2 else 11 - remainder for remainder in remainders
    ]


def find_invalid_byte_offset(data: bytes) -> int | None:
    try:
        data.decode()
    except UnicodeDecodeError as error:
        return error.start
    return None


def _read_csv_rows(data: bytes) -> list[list] | None:
    text = (
        data.decode(
            "utf-8-sig" if find_invalid_byte_offset(data) is None else "latin-1"
        )
        + "\n"
    )
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^;\n]*?)(;|\r?\n)')
    rows, row, offset = [], [], 0
    while offset < len(text):
        if not (match := field_pattern.match(text, offset)):
            return None
        row.append((match[1] or "").replace('""', '"') + match[2])
        if match[3] != ";":
            rows += [row] if len(row) > 1 or match[0] != match[3] else []
            row = []
        offset = match.end()
    return None if any(len(row) > len(rows[0]) for row in rows) else rows


def _read_xlsx_rows(data: bytes) -> list[list] | None:
    if (members := read_zip_members(data)) is None:
        return None
    parts = {name: content.decode() for name, content in members.items()}
    sheet_rel_id = re.search('<sheet [^>]*r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{sheet_rel_id}"[^>]*Target="(?:/xl/)?(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = []
    for row in re.findall("(?s)<row.*?</row>", parts[f"xl/{sheet_path}"]):
        cells = {}
        for column_letter, cell_type, body in re.findall(
            r'(?s)<c r="([A-Z])\d+"(?: t="(\w+)")?>(.*?)</c>', row
        ):
            text = html.unescape(
                re.sub(
                    "<.*?>",
                    "",
                    shared_strings[int(body[3:-4])] if cell_type == "s" else body,
                )
            )
            cells[ord(column_letter) - 65] = (
                text if cell_type else text.replace(".", ",")
            )
        rows += [[cells.get(index) for index in range(max(cells) + 1)]] if cells else []
    return rows


def parse_table(name: str, data: bytes) -> tuple[list, list[list]] | None:
    """Return the header and the records padded to its width, or ``None`` if the file is unreadable."""
    rows = (
        _read_xlsx_rows(data)
        if name.lower().endswith(".xlsx")
        else _read_csv_rows(data)
    )
    if not rows:
        return None
    width = len(rows[0])
    return rows[0], [
        [None if c in NULL_VALUES else c for c in (row + [None] * width)[:width]]
        for row in rows[1:]
    ]


def read_zip_members(data: bytes) -> dict[str, bytes] | None:
    if not zipfile.is_zipfile(io.BytesIO(data)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(data))
    return {
        name: archive.read(name)
        for name in archive.namelist()
        if not name.endswith("/")
    }


def archives(files: list[dict]) -> list[dict]:
    return [file for file in files if file["file_path"].endswith(".zip")]


def iter_member_tables(files: list[dict]):
    for file in archives(files):
        for name, data in (read_zip_members(file["file_bytes"]) or {}).items():
            if name.lower().endswith((".csv", ".txt", ".xlsx")) and (
                table := parse_table(name, data)
            ):
                yield file, name, *table


def aligned(header: list[str]) -> list[str]:
    names = [
        name.strip().upper().replace("Ç", "C").replace("Ã", "A") for name in header
    ]
    return [
        {"CD_CONTA": "CD_CONTA_CONTABIL", "SALDO_FINAL": "VL_SALDO_FINAL"}.get(
            name, name
        )
        for name in names
    ]


def member_statuses(files: list[dict]) -> list[tuple]:
    rows = []
    for file in archives(files):
        members = read_zip_members(file["file_bytes"])
        if not period_of(file) or not members:
            status = (
                "undated"
                if not period_of(file)
                else "bad_archive" if members is None else "no_members"
            )
            rows.append((file["file_id"], "", status, 0))
            continue
        for name, data in members.items():
            if not name.lower().endswith((".csv", ".txt", ".xlsx")):
                outcome = "ignored", 0
            elif not (table := parse_table(name, data)):
                outcome = "unreadable", 0
            elif set(REQUIRED_COLUMNS) - set(aligned(table[0])):
                outcome = "missing_columns", 0
            else:
                outcome = "loaded", len(table[1])
            rows.append((file["file_id"], name, *outcome))
    return rows


def ledger_records(files: list[dict], include_undated: bool = False):
    for file, member, header, rows in iter_member_tables(files):
        if (include_undated or period_of(file)) and set(REQUIRED_COLUMNS) <= set(
            names := aligned(header)
        ):
            for row_pos, row in enumerate(rows, 1):
                yield file, member, row_pos, {
                    name: row[names.index(name)] for name in names
                }


def claims(files: list[dict]) -> list[tuple]:
    lines = []
    for file, member, row_pos, cells in ledger_records(files):
        key, _, description, amount = map(cells.get, REQUIRED_COLUMNS)
        if (
            "evento" in (description or "").lower()
            or "sinistro" in (description or "").lower()
        ):
            lines.append(
                (
                    file["file_id"],
                    member,
                    row_pos,
                    key and key.strip(),
                    *period_of(file),
                    parse_amount(amount),
                )
            )
    return lines


def registry_records(files: list[dict], *extra_patterns: str):
    patterns = [
        "REGISTRO_ANS|REGISTRO_OPERADORA|CD_NOTA",
        "CNPJ",
        "(N[OM]_)?RAZAO_SOCIAL",
        "MODALIDADE",
        "UF",
    ]
    patterns += extra_patterns
    for file in sorted(files, key=lambda file: file["file_id"]):
        if "cadop" in get_file_name(file).lower() and (
            table := parse_table(get_file_name(file), file["file_bytes"])
        ):
            for row_pos, row in enumerate(table[1], 1):
                cells = [
                    (name.strip().upper(), cell) for name, cell in zip(table[0], row)
                ]
                values = (
                    next((cell for name, cell in cells if re.fullmatch(p, name)), None)
                    for p in patterns
                )
                if any(re.fullmatch(patterns[0], name) for name, _ in cells):
                    yield file["file_id"], row_pos, *values


def master(files: list[dict]) -> dict[str, tuple]:
    entities = {}
    for file_id, _, key, *values in registry_records(files):
        if key is not None:
            entities.setdefault(key.strip(), (*values, file_id))
    return entities


def build_consolidated_rows(files: list[dict]) -> list[tuple]:
    entities = master(files)
    totals = defaultdict(Decimal)
    rows = []
    for *_, key, year, quarter, amount in claims(files):
        if amount and entities:
            totals[key, year, quarter] += amount
    for (key, year, quarter), amount in totals.items():
        values = zip(entities.get(key, PLACEHOLDER_VALUES), PLACEHOLDER_VALUES)
        tax_id, name, modality, state = (
            placeholder if value is None else value for value, placeholder in values
        )
        flags = is_valid_tax_id(tax_id), bool(name.strip()), amount > 0
        rows.append(
            (
                tax_id,
                name,
                key,
                modality,
                state,
                quarter,
                year,
                amount,
                *flags,
                all(flags),
            )
        )
    rows.sort(key=lambda row: (row[6], row[5], row[1], row[0], row[2] is None, row[2]))
    return [(pos, *row) for pos, row in enumerate(rows, 1)]


def summary(files: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in build_consolidated_rows(files):
        groups[row[2], row[5]].append(row[8])
    sorted_groups = sorted(groups.items(), key=lambda group: (-sum(group[1]), group[0]))
    return [
        (
            pos,
            *key,
            sum(values),
            float(statistics.mean(values)),
            float(statistics.stdev(values) if values[1:] else 0),
        )
        for pos, (key, values) in enumerate(sorted_groups, 1)
    ]


def extract_links(pages: list[dict]) -> dict[str, list[tuple[str, str]]]:
    """Map the URL of each fetched page to its links, as ``(href, absolute URL)`` pairs."""

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and "href" in dict(attrs):
                hrefs.append(dict(attrs[::-1])["href"] or "")

    links_by_page = {}
    for page in pages:
        if page["html"] is not None:
            hrefs = []
            AnchorParser().feed(page["html"])
            links_by_page[page["url"]] = [
                (href, urljoin(page["url"], href)) for href in hrefs
            ]
    return links_by_page


def find_candidate_links(pages: list[dict], keep_duplicate_years: bool = True):
    """Yield the matching links for each portal and kind, in crawl order."""
    links_by_page = extract_links(pages)
    for portal in {page["portal"] for page in pages}:
        for kind, directory, keyword in REGISTRY_PAGES:
            links = links_by_page.get(portal + directory, [])
            yield portal, kind, [
                (None, href, url) for href, url in links if keyword in href.lower()
            ]
        root = portal + "demonstracoes_contabeis/"
        years = [
            href.strip("/")
            for href, _ in links_by_page.get(root, [])
            if re.fullmatch(r"\d{4}", href.strip("/"))
        ]
        yield portal, "ledger", [
            (int(year), href, url)
            for year in sorted(
                years if keep_duplicate_years else set(years), reverse=True
            )
            for href, url in links_by_page.get(f"{root}{year}/", [])
            if re.fullmatch(r"(?i).*[1-4].*t.*\.zip", href)
        ]


def compute_crawl_depths(pages: list[dict]) -> list[tuple]:
    links_by_page = extract_links(pages)
    urls = {page["url"] for page in pages}
    visited = {
        page["url"]: (0, None) for page in pages if page["url"] == page["portal"]
    }
    frontier = sorted(visited)
    while frontier:
        previously_visited = set(visited)
        for parent in frontier:
            for _, url in links_by_page.get(parent, []):
                target = re.split("[?#]", url)[0]
                for child in urls & {target, target + "/"}:
                    visited.setdefault(child, (visited[parent][0] + 1, parent))
        frontier = sorted(set(visited) - previously_visited)
    return [(url, *visited.get(url, (None, None))) for url in urls]
