"""Declared schemas of the raw exports and of the prepared table.

Readers bind columns by name against these schemas, so an export with extra
columns or a different column order still reads correctly, and a missing
column reads as null instead of shifting its neighbours.
"""

from __future__ import annotations

from pyspark.sql import types as T

IDEB_ESCOLA = T.StructType([
    T.StructField("ano", T.IntegerType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("id_municipio", T.LongType()),
    T.StructField("id_escola", T.LongType()),
    T.StructField("rede", T.StringType()),
    T.StructField("ensino", T.StringType()),
    T.StructField("anos_escolares", T.StringType()),
    T.StructField("taxa_aprovacao", T.DoubleType()),
    T.StructField("indicador_rendimento", T.DoubleType()),
    T.StructField("nota_saeb_matematica", T.DoubleType()),
    T.StructField("nota_saeb_lingua_portuguesa", T.DoubleType()),
    T.StructField("nota_saeb_media_padronizada", T.DoubleType()),
    T.StructField("ideb", T.DoubleType()),
    T.StructField("projecao", T.DoubleType()),
])

INSE_ESCOLA = T.StructType([
    T.StructField("ano", T.IntegerType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("id_municipio", T.LongType()),
    T.StructField("id_escola", T.LongType()),
    T.StructField("rede", T.StringType()),
    T.StructField("tipo_localizacao", T.StringType()),
    T.StructField("quantidade_alunos", T.IntegerType()),
    T.StructField("valor_inse", T.DoubleType()),
    T.StructField("grupo_inse", T.StringType()),
])

TRANSICAO_UF = T.StructType([
    T.StructField("ano", T.IntegerType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("localizacao", T.StringType()),
    T.StructField("rede", T.StringType()),
    T.StructField("taxa_promocao_ef", T.DoubleType()),
    T.StructField("taxa_promocao_em", T.DoubleType()),
    T.StructField("taxa_repetencia_ef", T.DoubleType()),
    T.StructField("taxa_repetencia_em", T.DoubleType()),
    T.StructField("taxa_evasao_ef", T.DoubleType()),
    T.StructField("taxa_evasao_em", T.DoubleType()),
    T.StructField("taxa_migracao_eja_ef", T.DoubleType()),
    T.StructField("taxa_migracao_eja_em", T.DoubleType()),
])

CENARIOS = T.StructType([
    T.StructField("cenario_id", T.LongType()),
    T.StructField("solicitado_em", T.TimestampType()),
    T.StructField("recebido_em", T.TimestampType()),
    T.StructField("analista", T.StringType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("rede", T.StringType()),
    T.StructField("ideb", T.DoubleType()),
    T.StructField("nivel_socioeconomico", T.DoubleType()),
    T.StructField("taxa_evasao_historica", T.DoubleType()),
    T.StructField("observacao", T.StringType()),
])

EXPORTACAO_LINHAS = T.StructType([
    T.StructField("arquivo", T.StringType()),
    T.StructField("linha", T.LongType()),
    T.StructField("texto", T.StringType()),
])

RAW_TABLES = {
    "ideb_escola": IDEB_ESCOLA,
    "inse_escola": INSE_ESCOLA,
    "transicao_uf": TRANSICAO_UF,
    "cenarios": CENARIOS,
    "exportacao_linhas": EXPORTACAO_LINHAS,
}

# The labelled school table, in output order.
PREPARED = T.StructType([
    T.StructField("id_escola", T.LongType()),
    T.StructField("ideb", T.DoubleType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("rede", T.StringType()),
    T.StructField("nivel_socioeconomico", T.DoubleType()),
    T.StructField("taxa_evasao_historica", T.DoubleType()),
    T.StructField("alta_evasao", T.IntegerType()),
])

PREPARED_COLUMNS = [f.name for f in PREPARED.fields]
FEATURES = ["ideb", "nivel_socioeconomico", "taxa_evasao_historica"]
CATEGORICALS = ["sigla_uf", "rede"]
LABEL = "alta_evasao"
