"""CSV export-line parsing and the CSV hand-off round trip."""

from __future__ import annotations

from schoolrisk.plans.preparation import prepared_table
from schoolrisk.sources.csv_exports import classify_lines, parsed_rows
from schoolrisk.sources.csv_io import read_prepared_csv, write_prepared_csv
from schoolrisk.sources.csv_tables import import_csv_tables, read_csv_table
from schoolrisk.sources.tables import read_table
from tests.conftest import assert_same_rows


def _lines(spark, rows):
    return spark.createDataFrame(rows, "arquivo string, linha long, texto string")


def test_header_binding_tokens_and_rejections(spark):
    # made-up export files for the test: reordered headers, quoting, CR endings
    lines = _lines(spark, [
        ("ideb_2021_a.csv", 1, "id_escola,rede,ano,ideb,no_entidade,projecao"),
        ("ideb_2021_a.csv", 2, '11,estadual,2021.0,4.5,"Escola ""A"", centro",NA\r'),
        ("ideb_2021_a.csv", 3, "12, municipal ,2021,NaN,,N/A"),
        ("ideb_2021_a.csv", 4, '13,estadual,2021,"4,5",x,1.0'),
        ("ideb_2021_a.csv", 5, "14,estadual,2021"),
        ("ideb_2021_a.csv", 6, ""),
        ("ideb_2021_a.csv", 7, '15,"unterminated,2021,1.0,x,1.0'),
        ("inse_2015_b.csv", 1, "ano,id_escola,valor_inse,tipo_localizacao\r"),
        ("inse_2015_b.csv", 2, "2015,21,55.25,Urbana\r"),
        ("orphan_2015_c.csv", 5, "1,2,3"),
    ])
    classified = {(r.arquivo, r.linha): r for r in classify_lines(lines).collect()}
    a = classified[("ideb_2021_a.csv", 2)]
    assert (a.id_escola, a.rede, a.ano, a.ideb, a.no_entidade, a.projecao, a.reason) == \
        (11, "estadual", 2021, 4.5, 'Escola "A", centro', None, None)
    b = classified[("ideb_2021_a.csv", 3)]
    assert (b.rede, b.ideb, b.no_entidade, b.projecao, b.sigla_uf) == (" municipal ", None, None, None, None)
    assert classified[("ideb_2021_a.csv", 4)].reason == "bad_number:ideb"
    assert classified[("ideb_2021_a.csv", 5)].reason == "field_count"
    assert ("ideb_2021_a.csv", 6) not in classified
    assert classified[("ideb_2021_a.csv", 7)].reason is not None
    c = classified[("inse_2015_b.csv", 2)]
    assert (c.tipo, c.ano, c.id_escola, c.valor_inse, c.tipo_localizacao) == ("inse", 2015, 21, 55.25, "Urbana")
    assert classified[("orphan_2015_c.csv", 5)].reason == "no_header"
    assert parsed_rows(classify_lines(lines)).count() == 3


def test_prepared_csv_round_trip_keeps_nulls_text_and_doubles(spark, tmp_path):
    # made-up rows for the test: quotes, commas, empty and spaced text, tiny doubles
    rows = [(1, 0.1 + 0.2, "SP", "pública", None, 5.208164190170984, 1),
            (None, None, 'a "quoted", value', "", 1e-300, 2.0, 0),
            (3, 4.0, None, " spaced ", 50.0, None, 0)]
    df = spark.createDataFrame(rows, "id_escola long, ideb double, sigla_uf string, rede string, "
                                     "nivel_socioeconomico double, taxa_evasao_historica double, "
                                     "alta_evasao int")
    path = str(tmp_path / "prepared_csv")
    write_prepared_csv(df, path)
    assert_same_rows(read_prepared_csv(spark, path).collect(), rows, rel=0)


def test_publish_replaces_without_deleting(spark, tmp_path):
    from schoolrisk.plans.store import publish, published
    target = str(tmp_path / "out")
    first = publish(spark, target, lambda p: spark.range(3).write.parquet(p))
    second = publish(spark, target, lambda p: spark.range(5).write.parquet(p))
    assert published(spark, target)[""] == second
    assert spark.read.parquet(second).count() == 5 and spark.read.parquet(first).count() == 3


def test_schools_prepared_from_csv_files(spark, sf0001, tmp_path):
    files = {}
    for name in ["ideb_escola", "inse_escola", "transicao_uf"]:
        files[name] = str(tmp_path / f"{name}.csv")
        table = read_table(spark, sf0001, name)
        table.select(*reversed(table.columns)).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(files[name])
    import_csv_tables(spark, files, str(tmp_path / "base"))
    assert_same_rows(prepared_table(spark, str(tmp_path / "base")).collect(), prepared_table(spark, sf0001).collect())


def test_csv_columns_bind_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text('rede,extra,ano,valor_inse\n"a,""b""",x,2015.0,NA\n', encoding="utf-8")
    row = read_csv_table(spark, str(tmp_path / "t.csv"), "inse_escola").first()
    assert (row.rede, row.ano, row.valor_inse, row.id_escola) == ('a,"b"', 2015, None, None)


def test_exports_partitioned_by_year(spark, sf0001, tmp_path):
    for name in ["ideb_escola", "inse_escola", "transicao_uf"]:
        read_table(spark, sf0001, name).write.partitionBy("ano").parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(prepared_table(spark, str(tmp_path)).collect(), prepared_table(spark, sf0001).collect())
