"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet`` in the input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.core.folders import HadoopDirectory
from quarterbook.sources.store import OutputStore

SCHEMAS = {
    "ledger_lines": """archive_name string, member_name string, row_pos bigint, landed_at timestamp_ntz,
        data_ref string, reg_ans string, cd_conta_contabil string, descricao string,
        vl_saldo_inicial string, vl_saldo_final string""",
    "registry_rows": """row_id bigint, file_rank int, registro_operadora string, cnpj string, razao_social string,
        modalidade string, uf string, regiao_de_comercializacao string, data_registro_ans string,
        data_descredenciamento string, motivo_do_descredenciamento string""",
    "landed_files": "file_id bigint, portal string, file_path string, modified_at timestamp_ntz, file_bytes binary",
    "landing_manifest": "file_id bigint, portal string, file_path string, modified_at timestamp_ntz, stored_as string",
    "listing_pages": "url string, portal string, fetched_at timestamp_ntz, html string",
    "entity_dim": "registro_ans bigint, cnpj string, razao_social string, modalidade string, uf string",
    "expense_facts": """fact_id bigint, registro_ans bigint, ano smallint, trimestre smallint,
        valor_despesas decimal(15,2)""",
    "report_rows": """row_id bigint, cnpj string, razao_social string, registro_ans string, modalidade string,
        uf string, trimestre string, ano string, valor_despesas string""",
    "read_requests": """request_id bigint, requested_at timestamp_ntz, endpoint string, cnpj string,
        search_term string, page_no int, page_size int""",
}


def get_table_path(input_dir: str, name: str) -> str:
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, input_dir: str, name: str) -> bool:
    return HadoopDirectory(spark, get_table_path(input_dir, name)).exists()


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    If the input table does not exist, fall back to a versioned table of the same name published in that folder,
    so that one job's output folder can be used as the next job's input.
    """
    if (
        not table_exists(spark, input_dir, name)
        and (published_table := OutputStore(spark, input_dir).table(name)).exists()
    ):
        return published_table.read().to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up newly added Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Use a glob so that the path can also be a single file, which the streaming file source otherwise rejects.
    return reader.parquet(get_table_path(input_dir, "{" + name + "}"))
