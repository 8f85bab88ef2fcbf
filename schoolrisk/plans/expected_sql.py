"""Reference SQL for the queries whose result plain SQL can state.

Each constant is a self-contained DuckDB query over views named after the
raw exports (``ideb_escola``, ``inse_escola``, ``transicao_uf``,
``cenarios``, ``exportacao_linhas``).  The test suite runs it next to the
Spark job of the same name and compares the rows.  Scalars that the job
computes once (fill means, threshold) are ``MATERIALIZED`` so that every row
uses one value, as in the job.
"""

from __future__ import annotations

_NET = ("CASE WHEN lower({c}) IN ('estadual', 'municipal', 'federal') THEN 'pública' "
        "ELSE lower({c}) END")


def _net(c: str) -> str:
    return _NET.format(c=c)


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


QUALITY_INDEX_YEAR_SQL = f"""
SELECT id_escola, {_nan('ideb')} AS ideb, sigla_uf, {_net('rede')} AS rede
FROM ideb_escola WHERE ano = 2021
"""

SOCIOECONOMIC_YEAR_SQL = f"""
SELECT id_escola, {_nan('valor_inse')} AS nivel_socioeconomico
FROM inse_escola WHERE ano = 2015
"""

REGIONAL_RATE_MEAN_SQL = f"""
SELECT sigla_uf, rede, avg(taxa) AS taxa_evasao_historica,
       count(*)::BIGINT AS n_rows, count(taxa)::BIGINT AS n_values
FROM (SELECT sigla_uf, {_net('rede')} AS rede, {_nan('taxa_evasao_em')} AS taxa
      FROM transicao_uf WHERE ano = 2021)
WHERE sigla_uf IS NOT NULL AND rede IS NOT NULL
GROUP BY sigla_uf, rede
"""

JOIN_SOCIOECONOMIC_SQL = f"""
SELECT q.id_escola, q.ideb, q.sigla_uf, q.rede, n.nivel_socioeconomico
FROM ({QUALITY_INDEX_YEAR_SQL}) q
LEFT JOIN ({SOCIOECONOMIC_YEAR_SQL}) n ON q.id_escola IS NOT DISTINCT FROM n.id_escola
"""

JOIN_REGIONAL_RATE_SQL = f"""
SELECT j.id_escola, j.ideb, j.sigla_uf, j.rede, j.nivel_socioeconomico, r.taxa_evasao_historica
FROM ({JOIN_SOCIOECONOMIC_SQL}) j
LEFT JOIN ({REGIONAL_RATE_MEAN_SQL}) r ON j.sigla_uf = r.sigla_uf AND j.rede = r.rede
"""

# Common table expressions that end in ``prepared``; append a SELECT.
PREPARED_CTES = f"""
WITH joined AS MATERIALIZED ({JOIN_REGIONAL_RATE_SQL}),
means AS MATERIALIZED (
  SELECT avg(ideb) AS mi, avg(nivel_socioeconomico) AS mn, avg(taxa_evasao_historica) AS mr
  FROM joined),
filled AS MATERIALIZED (
  SELECT id_escola, coalesce(ideb, mi) AS ideb, sigla_uf, rede,
         coalesce(nivel_socioeconomico, mn) AS nivel_socioeconomico,
         coalesce(taxa_evasao_historica, mr) AS taxa_evasao_historica
  FROM joined, means),
thr AS MATERIALIZED (
  SELECT max(taxa_evasao_historica) AS max_rate,
         coalesce(max(taxa_evasao_historica) <= 20, false) AS used_median,
         CASE WHEN max(taxa_evasao_historica) <= 20 THEN median(taxa_evasao_historica)
              ELSE 20 END::DOUBLE AS threshold
  FROM filled),
prepared AS (
  SELECT id_escola, ideb, sigla_uf, rede, nivel_socioeconomico, taxa_evasao_historica,
         CAST(CASE WHEN taxa_evasao_historica > threshold THEN 1 ELSE 0 END AS INTEGER)
           AS alta_evasao
  FROM filled, thr)
"""

PREPARE_SCHOOLS_SQL = PREPARED_CTES + "SELECT * FROM prepared"

AT_RISK_SCHOOLS_SQL = PREPARED_CTES + "SELECT * FROM prepared WHERE alta_evasao = 1"

IMPUTATION_MEANS_SQL = f"""
WITH joined AS ({JOIN_REGIONAL_RATE_SQL})
SELECT avg(ideb) AS mean_ideb, avg(nivel_socioeconomico) AS mean_nse,
       avg(taxa_evasao_historica) AS mean_rate,
       count(*) FILTER (WHERE ideb IS NULL)::BIGINT AS filled_ideb,
       count(*) FILTER (WHERE nivel_socioeconomico IS NULL)::BIGINT AS filled_nse,
       count(*) FILTER (WHERE taxa_evasao_historica IS NULL)::BIGINT AS filled_rate
FROM joined
"""

ADAPTIVE_THRESHOLD_SQL = PREPARED_CTES + """
SELECT max_rate, used_median, threshold,
       (SELECT count(*) FROM filled WHERE taxa_evasao_historica = threshold)::BIGINT AS at_threshold,
       (SELECT count(*) FROM filled WHERE taxa_evasao_historica > threshold)::BIGINT AS at_risk
FROM thr
"""

OVERVIEW_KPIS_SQL = PREPARED_CTES + """
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE alta_evasao = 1)::BIGINT AS at_risk,
       avg(taxa_evasao_historica) AS mean_rate, avg(ideb) AS mean_ideb
FROM prepared
"""

RISK_BY_STATE_SQL = PREPARED_CTES + """
SELECT sigla_uf, sum(alta_evasao)::BIGINT AS at_risk
FROM prepared WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf
"""

RISK_SHARE_BY_NETWORK_SQL = PREPARED_CTES + """
, per AS (SELECT rede, sum(alta_evasao)::BIGINT AS at_risk FROM prepared
          WHERE rede IS NOT NULL GROUP BY rede)
SELECT rede, at_risk,
       CASE WHEN sum(at_risk) OVER () > 0
            THEN at_risk::DOUBLE / sum(at_risk) OVER () END AS share
FROM per
"""

STATE_RISK_SUMMARY_SQL = PREPARED_CTES + """
, s AS (SELECT sigla_uf AS Estado, sum(alta_evasao)::BIGINT AS Escolas_Risco,
               avg(taxa_evasao_historica) AS Taxa_Media_Evasao,
               count(id_escola)::BIGINT AS Total_Escolas
        FROM prepared WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf)
SELECT *, CASE WHEN Total_Escolas > 0
               THEN Escolas_Risco::DOUBLE / Total_Escolas * 100 END AS Percentual_Risco
FROM s
"""

STATE_RISK_RANKING_SQL = f"""
WITH summary AS ({STATE_RISK_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY Percentual_Risco DESC NULLS LAST, Estado ASC) AS INTEGER)
         AS posicao,
       Estado, Escolas_Risco, Taxa_Media_Evasao, Total_Escolas, Percentual_Risco
FROM summary
"""

NETWORK_COMPARISON_SQL = PREPARED_CTES + """
SELECT rede, sum(alta_evasao)::BIGINT AS Escolas_Risco,
       round_even(avg(alta_evasao) * 100, 0) / 100 AS Percentual_Risco,
       round_even(avg(taxa_evasao_historica) * 100, 0) / 100 AS Taxa_Media_Evasao,
       round_even(avg(ideb) * 100, 0) / 100 AS IDEB_Medio,
       round_even(avg(nivel_socioeconomico) * 100, 0) / 100 AS NSE_Medio,
       count(id_escola)::BIGINT AS Total_Escolas
FROM prepared WHERE rede IS NOT NULL GROUP BY rede
"""

STATE_NETWORK_RISK_SQL = PREPARED_CTES + """
SELECT sigla_uf, rede, count(*)::BIGINT AS n_rows, sum(alta_evasao)::BIGINT AS at_risk,
       sum(alta_evasao)::DOUBLE / count(*) * 100 AS percent, avg(ideb) AS mean_ideb
FROM prepared WHERE sigla_uf IS NOT NULL AND rede IS NOT NULL GROUP BY sigla_uf, rede
"""

_CORR_COLS = ["ideb", "nivel_socioeconomico", "taxa_evasao_historica", "alta_evasao"]


def _corr_pairs() -> str:
    rows = []
    for a in _CORR_COLS:
        for b in _CORR_COLS:
            r = (f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN "
                 f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")
            if a == b:
                r = f"CASE WHEN ({r}) IS NOT NULL THEN 1.0 END"
            rows.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, ({r})::DOUBLE AS r FROM prepared")
    return "\nUNION ALL\n".join(rows)


CORRELATION_MATRIX_SQL = PREPARED_CTES + _corr_pairs()

FACTOR_RANKING_SQL = PREPARED_CTES + """
, f AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS factor, abs(CASE WHEN regr_sxx(alta_evasao, {c}) * regr_syy(alta_evasao, {c}) > 0 "
    f"THEN regr_sxy(alta_evasao, {c}) / sqrt(regr_sxx(alta_evasao, {c}) * regr_syy(alta_evasao, {c})) END)"
    f"::DOUBLE AS abs_r FROM prepared"
    for c in ["ideb", "nivel_socioeconomico", "taxa_evasao_historica"]) + """)
SELECT CAST(row_number() OVER (ORDER BY abs_r DESC NULLS LAST, factor) AS INTEGER) AS posicao,
       factor, abs_r
FROM f
"""

DISTINCT_VALUES_SQL = PREPARED_CTES + """
SELECT DISTINCT 'sigla_uf' AS column_name, sigla_uf AS value FROM prepared
UNION ALL
SELECT DISTINCT 'rede' AS column_name, rede AS value FROM prepared
"""

_HAZEN = """
  SELECT variable, alta_evasao, n,
         sum(value * greatest(0, 1 - abs(i - least(greatest(n * 0.25 - 0.5, 0), n - 1)))) AS q1,
         sum(value * greatest(0, 1 - abs(i - least(greatest(n * 0.5 - 0.5, 0), n - 1)))) AS median,
         sum(value * greatest(0, 1 - abs(i - least(greatest(n * 0.75 - 0.5, 0), n - 1)))) AS q3
  FROM ranked GROUP BY variable, alta_evasao, n
"""

BOX_STATS_SQL = PREPARED_CTES + """
, vals AS (
  SELECT 'ideb' AS variable, alta_evasao, ideb AS value FROM prepared WHERE ideb IS NOT NULL
  UNION ALL
  SELECT 'nivel_socioeconomico', alta_evasao, nivel_socioeconomico FROM prepared
  WHERE nivel_socioeconomico IS NOT NULL),
ranked AS (
  SELECT variable, alta_evasao, value,
         row_number() OVER (PARTITION BY variable, alta_evasao ORDER BY value) - 1 AS i,
         count(*) OVER (PARTITION BY variable, alta_evasao) AS n
  FROM vals),
quart AS (""" + _HAZEN + """)
SELECT q.variable, q.alta_evasao, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       (SELECT min(v.value) FROM vals v WHERE v.variable = q.variable
          AND v.alta_evasao = q.alta_evasao AND v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       (SELECT max(v.value) FROM vals v WHERE v.variable = q.variable
          AND v.alta_evasao = q.alta_evasao AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM quart q
"""

BOX_OUTLIERS_SQL = f"""
WITH box AS ({BOX_STATS_SQL}),
{PREPARED_CTES.strip()[len('WITH'):]}
, vals AS (
  SELECT 'ideb' AS variable, alta_evasao, id_escola, ideb AS value FROM prepared
  WHERE ideb IS NOT NULL
  UNION ALL
  SELECT 'nivel_socioeconomico', alta_evasao, id_escola, nivel_socioeconomico FROM prepared
  WHERE nivel_socioeconomico IS NOT NULL)
SELECT v.variable, v.alta_evasao, v.id_escola, v.value
FROM vals v JOIN box b ON v.variable = b.variable AND v.alta_evasao = b.alta_evasao
WHERE v.value < b.whisker_lo OR v.value > b.whisker_hi
"""

_DESCRIBE = """
SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, max({c}) AS max
FROM prepared
"""

DESCRIBE_NUMERIC_SQL = PREPARED_CTES + "\nUNION ALL\n".join(
    _DESCRIBE.format(c=c) for c in ["ideb", "nivel_socioeconomico", "taxa_evasao_historica"])

CLASS_BALANCE_SQL = PREPARED_CTES + """
, c AS (SELECT alta_evasao, count(*)::BIGINT AS n FROM prepared
        WHERE alta_evasao IS NOT NULL GROUP BY alta_evasao)
SELECT CAST(row_number() OVER (ORDER BY n DESC, alta_evasao) AS INTEGER) AS posicao,
       alta_evasao, n, n::DOUBLE / sum(n) OVER () * 100 AS percent
FROM c
"""

LABEL_DISTRIBUTION_SQL = PREPARED_CTES + """
, c AS (SELECT alta_evasao, count(*)::BIGINT AS n FROM prepared
        WHERE alta_evasao IS NOT NULL GROUP BY alta_evasao)
SELECT alta_evasao, n, (count(*) OVER ())::BIGINT AS n_distinct FROM c ORDER BY n DESC, alta_evasao
"""

DISTINCT_COUNT_SQL = PREPARED_CTES + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS n_distinct FROM prepared"
    for c in ["id_escola", "ideb", "sigla_uf", "rede", "nivel_socioeconomico",
              "taxa_evasao_historica", "alta_evasao"])

_RAW_COLUMNS = {
    "ideb_escola": (["ano", "sigla_uf", "id_municipio", "id_escola", "rede", "ensino",
                     "anos_escolares"],
                    ["taxa_aprovacao", "indicador_rendimento", "nota_saeb_matematica",
                     "nota_saeb_lingua_portuguesa", "nota_saeb_media_padronizada", "ideb",
                     "projecao"]),
    "inse_escola": (["ano", "sigla_uf", "id_municipio", "id_escola", "rede", "tipo_localizacao",
                     "quantidade_alunos", "grupo_inse"], ["valor_inse"]),
    "transicao_uf": (["ano", "sigla_uf", "localizacao", "rede"],
                     ["taxa_promocao_ef", "taxa_promocao_em", "taxa_repetencia_ef",
                      "taxa_repetencia_em", "taxa_evasao_ef", "taxa_evasao_em",
                      "taxa_migracao_eja_ef", "taxa_migracao_eja_em"]),
    "cenarios": (["cenario_id", "solicitado_em", "recebido_em", "analista", "sigla_uf", "rede",
                  "observacao"], ["ideb", "nivel_socioeconomico", "taxa_evasao_historica"]),
}


def _missing_sql() -> str:
    parts = []
    for table, (plain, floating) in _RAW_COLUMNS.items():
        for c in plain:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing, "
                         f"count(*) AS n FROM {table}")
        for c in floating:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))::BIGINT AS missing, "
                         f"count(*) AS n FROM {table}")
    return ("SELECT table_name, column_name, missing, missing::DOUBLE / n * 100 AS percent FROM ("
            + "\nUNION ALL\n".join(parts) + ") WHERE missing > 0")


MISSING_REPORT_SQL = _missing_sql()

TABLE_PROFILE_SQL = PREPARED_CTES + """
, n AS (SELECT count(*)::BIGINT AS n_rows FROM prepared)
SELECT column_name, data_type, non_null, n_rows, 7 AS n_cols FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null FROM prepared"
    for c, t in [("id_escola", "bigint"), ("ideb", "double"), ("sigla_uf", "string"),
                 ("rede", "string"), ("nivel_socioeconomico", "double"),
                 ("taxa_evasao_historica", "double"), ("alta_evasao", "int")]) + ") t, n"

PREVIEW_SQL = PREPARED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY id_escola NULLS FIRST, ideb NULLS FIRST,
         sigla_uf NULLS FIRST, rede NULLS FIRST, nivel_socioeconomico NULLS FIRST,
         taxa_evasao_historica NULLS FIRST, alta_evasao NULLS FIRST) AS INTEGER) AS posicao, *
FROM prepared
ORDER BY posicao LIMIT 5
"""


def _dq_sql() -> str:
    cols = ["id_escola", "ideb", "sigla_uf", "rede", "nivel_socioeconomico",
            "taxa_evasao_historica", "alta_evasao"]
    parts = ["SELECT 'shape', 'table', 'n_rows', count(*)::DOUBLE FROM prepared",
             "SELECT 'shape', 'table', 'n_cols', 7.0"]
    for c in cols:
        parts.append(f"SELECT 'missing', '{c}', 'missing', count(*) FILTER (WHERE {c} IS NULL)::DOUBLE "
                     f"FROM prepared HAVING count(*) FILTER (WHERE {c} IS NULL) > 0")
        parts.append(f"SELECT 'missing', '{c}', 'percent', "
                     f"count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) * 100 "
                     f"FROM prepared HAVING count(*) FILTER (WHERE {c} IS NULL) > 0")
    parts.append("SELECT 'label', alta_evasao::VARCHAR, 'n', count(*)::DOUBLE FROM prepared "
                 "WHERE alta_evasao IS NOT NULL GROUP BY alta_evasao")
    parts.append("SELECT 'label', 'all', 'percent_at_risk', "
                 "count(*) FILTER (WHERE alta_evasao = 1)::DOUBLE / count(*) * 100 FROM prepared")
    for c in ["ideb", "nivel_socioeconomico", "taxa_evasao_historica"]:
        for stat, expr in [("count", f"count({c})::DOUBLE"), ("mean", f"avg({c})"),
                           ("std", f"stddev_samp({c})"), ("min", f"min({c})"),
                           ("p25", f"quantile_cont({c}, 0.25)"),
                           ("p50", f"quantile_cont({c}, 0.5)"),
                           ("p75", f"quantile_cont({c}, 0.75)"), ("max", f"max({c})")]:
            parts.append(f"SELECT 'describe', '{c}', '{stat}', ({expr})::DOUBLE FROM prepared")
    body = "\nUNION ALL\n".join(parts)
    return (PREPARED_CTES + f", dq(section, item, statistic, value) AS ({body})\n"
            "SELECT section, item, statistic, value FROM dq")


DATA_QUALITY_REPORT_SQL = _dq_sql()

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS n_distinct, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT "
    f"AS n_extra"
    for t in ["ideb_escola", "inse_escola", "transicao_uf", "cenarios", "exportacao_linhas"])

NETWORK_RECODING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, rede, {_net('rede')} AS rede_normalizada, "
    f"count(*)::BIGINT AS n_rows FROM {t} GROUP BY rede"
    for t in ["ideb_escola", "inse_escola", "transicao_uf"])

YEAR_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, ano, count(*)::BIGINT AS n_rows, "
    f"count(DISTINCT sigla_uf)::BIGINT AS n_states FROM {t} GROUP BY ano"
    for t in ["ideb_escola", "inse_escola", "transicao_uf"])

CONFLICTING_SOCIOECONOMIC_VALUES_SQL = f"""
SELECT id_escola, ano, count(*)::BIGINT AS n_rows, count(DISTINCT v)::BIGINT AS n_values,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT id_escola, ano, {_nan('valor_inse')} AS v FROM inse_escola)
GROUP BY id_escola, ano HAVING count(DISTINCT v) >= 2
"""

RATE_RELEASE_CONFLICTS_SQL = """
SELECT ano, sigla_uf, localizacao, rede, count(*)::BIGINT AS n_rows,
       count(DISTINCT coalesce(CASE WHEN isnan(taxa_evasao_em) THEN 'nan'
                                    ELSE taxa_evasao_em::VARCHAR END, 'null'))::BIGINT
         AS n_evasao_em,
       count(DISTINCT coalesce(CASE WHEN isnan(taxa_evasao_em) THEN 'nan'
                                    ELSE taxa_evasao_em::VARCHAR END, 'null')) > 1 AS conflicting
FROM transicao_uf GROUP BY ano, sigla_uf, localizacao, rede HAVING count(*) > 1
"""

JOIN_FANOUT_BY_SCHOOL_SQL = f"""
WITH q AS (SELECT id_escola, count(*) AS quality_rows FROM ({QUALITY_INDEX_YEAR_SQL}) GROUP BY id_escola),
     s AS (SELECT id_escola, count(*) AS socio_rows FROM ({SOCIOECONOMIC_YEAR_SQL}) GROUP BY id_escola)
SELECT q.id_escola, q.quality_rows::BIGINT AS quality_rows,
       coalesce(s.socio_rows, 0)::BIGINT AS socio_rows,
       (q.quality_rows * greatest(coalesce(s.socio_rows, 0), 1))::BIGINT AS joined_rows
FROM q LEFT JOIN s ON q.id_escola IS NOT DISTINCT FROM s.id_escola
"""

UNMATCHED_SCHOOLS_SQL = f"""
WITH q AS ({QUALITY_INDEX_YEAR_SQL}),
     s AS (SELECT DISTINCT id_escola FROM ({SOCIOECONOMIC_YEAR_SQL}))
SELECT sigla_uf, count(*)::BIGINT AS quality_rows,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM s WHERE s.id_escola IS NOT DISTINCT FROM q.id_escola))::BIGINT
         AS unmatched_rows,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM s WHERE s.id_escola IS NOT DISTINCT FROM q.id_escola))::DOUBLE
         / count(*) * 100 AS percent
FROM q GROUP BY sigla_uf
"""

UNMATCHED_RATE_GROUPS_SQL = f"""
WITH j AS ({JOIN_SOCIOECONOMIC_SQL}),
     r AS ({REGIONAL_RATE_MEAN_SQL}),
     p AS (SELECT sigla_uf, rede, count(*)::BIGINT AS n_rows FROM j GROUP BY sigla_uf, rede)
SELECT p.sigla_uf, p.rede, p.n_rows,
       CASE WHEN p.sigla_uf IS NULL OR p.rede IS NULL THEN 'null_key'
            WHEN r.sigla_uf IS NULL THEN 'no_group' ELSE 'no_value' END AS reason
FROM p LEFT JOIN r ON p.sigla_uf = r.sigla_uf AND p.rede = r.rede
WHERE r.taxa_evasao_historica IS NULL
"""

QUALITY_INDEX_BY_YEAR_STATE_SQL = f"""
SELECT ano, sigla_uf, rede, count(*)::BIGINT AS n_rows, count(ideb)::BIGINT AS n_ideb,
       avg(ideb) AS mean_ideb, count(DISTINCT id_escola)::BIGINT AS distinct_schools
FROM (SELECT ano, sigla_uf, {_net('rede')} AS rede, id_escola, {_nan('ideb')} AS ideb
      FROM ideb_escola)
GROUP BY ano, sigla_uf, rede
"""

_STAND_IN = PREPARED_CTES + """
, scored AS (SELECT *, ideb / 10 AS probability,
                    CAST(CASE WHEN ideb > 5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
             FROM prepared)
"""

CONFUSION_MATRIX_SQL = _STAND_IN + """
, grid AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       (SELECT count(*) FROM scored s WHERE s.alta_evasao = g.actual
          AND s.prediction = g.predicted)::BIGINT AS n
FROM grid g
"""

_CELLS = """
, c AS (SELECT count(*) FILTER (WHERE alta_evasao = 0 AND prediction = 0) AS tn,
               count(*) FILTER (WHERE alta_evasao = 0 AND prediction = 1) AS fp,
               count(*) FILTER (WHERE alta_evasao = 1 AND prediction = 0) AS fn,
               count(*) FILTER (WHERE alta_evasao = 1 AND prediction = 1) AS tp,
               count(*) AS n FROM scored)
"""

BINARY_METRICS_SQL = _STAND_IN + _CELLS + """
, pr AS (SELECT CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
                CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0 END AS f1
FROM pr
"""

ACCURACY_SQL = _STAND_IN + """
SELECT count(*)::BIGINT AS n,
       count(*) FILTER (WHERE prediction = alta_evasao)::BIGINT AS correct,
       CASE WHEN count(*) > 0
            THEN (count(*) FILTER (WHERE prediction = alta_evasao))::DOUBLE / count(*) END AS accuracy
FROM scored
"""

CLASSIFICATION_REPORT_SQL = _STAND_IN + _CELLS + """
, k AS (SELECT CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0 END AS p0,
               CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0 END AS r0,
               CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS p1,
               CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS r1,
               tn + fp AS s0, tp + fn AS s1, tn, tp, n FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
                CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM k)
SELECT '0' AS name, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tn + tp)::DOUBLE / n END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n END, CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n END, n::BIGINT FROM f
"""

PROBABILITY_SUMMARY_SQL = _STAND_IN + """
SELECT min(probability) AS prob_min, max(probability) AS prob_max,
       avg(probability) AS prob_mean, median(probability) AS prob_median
FROM scored
"""

RISK_BANDS_SQL = _STAND_IN + """
SELECT id_escola, probability, prediction, probability * 100 AS percent,
       CASE WHEN prediction = 1 THEN 'Alto Risco' ELSE 'Baixo Risco' END AS status,
       CASE WHEN probability * 100 < 50 THEN 'low' WHEN probability * 100 < 80 THEN 'medium'
            WHEN probability IS NOT NULL THEN 'high' END AS band,
       probability * 100 >= 90 AS alert
FROM scored
"""


LATEST_SCENARIO_REQUESTS_SQL = """
WITH v AS (
  SELECT *, count(*) OVER (PARTITION BY cenario_id) AS n_rows,
         dense_rank() OVER (PARTITION BY cenario_id ORDER BY solicitado_em) AS version_no,
         row_number() OVER (PARTITION BY cenario_id ORDER BY solicitado_em DESC) AS latest
  FROM cenarios)
SELECT cenario_id, timezone('UTC', solicitado_em) AS solicitado_em,
       timezone('UTC', recebido_em) AS recebido_em, analista, sigla_uf, rede, ideb,
       nivel_socioeconomico, taxa_evasao_historica, observacao,
       (max(version_no) OVER (PARTITION BY cenario_id))::BIGINT AS n_versions, n_rows::BIGINT AS n_rows
FROM v QUALIFY latest = 1
"""

SCENARIO_GRID_SQL = PREPARED_CTES + """
, s AS (SELECT DISTINCT sigla_uf FROM prepared WHERE sigla_uf IS NOT NULL),
  r AS (SELECT DISTINCT rede FROM prepared WHERE rede IS NOT NULL),
  m AS (SELECT avg(taxa_evasao_historica) AS taxa_evasao_historica FROM prepared)
SELECT k / 10.0 AS ideb, CAST(nse AS DOUBLE) AS nivel_socioeconomico, s.sigla_uf, r.rede,
       m.taxa_evasao_historica
FROM range(0, 101) t(k), range(30, 81) u(nse), s, r, m
"""


def _by_year_sql() -> str:
    years = ", ".join(str(y) for y in range(2007, 2022, 2))
    return f"""
WITH q AS (SELECT ano, id_escola, {_nan('ideb')} AS ideb, sigla_uf, {_net('rede')} AS rede
           FROM ideb_escola WHERE ano IN ({years})),
n AS ({SOCIOECONOMIC_YEAR_SQL}),
r AS (SELECT ano, sigla_uf, rede, avg(taxa) AS taxa_evasao_historica FROM (
        SELECT ano, sigla_uf, {_net('rede')} AS rede, {_nan('taxa_evasao_em')} AS taxa
        FROM transicao_uf WHERE ano IN ({years}))
      WHERE sigla_uf IS NOT NULL AND rede IS NOT NULL GROUP BY ano, sigla_uf, rede),
joined AS MATERIALIZED (
  SELECT q.ano, q.id_escola, q.ideb, q.sigla_uf, q.rede, n.nivel_socioeconomico,
         r.taxa_evasao_historica
  FROM q LEFT JOIN n ON q.id_escola IS NOT DISTINCT FROM n.id_escola
  LEFT JOIN r ON q.ano = r.ano AND q.sigla_uf = r.sigla_uf AND q.rede = r.rede),
means AS MATERIALIZED (SELECT ano, avg(ideb) AS mi, avg(nivel_socioeconomico) AS mn,
                              avg(taxa_evasao_historica) AS mr FROM joined GROUP BY ano),
filled AS MATERIALIZED (
  SELECT j.ano, id_escola, coalesce(ideb, mi) AS ideb, sigla_uf, rede,
         coalesce(nivel_socioeconomico, mn) AS nivel_socioeconomico,
         coalesce(taxa_evasao_historica, mr) AS taxa_evasao_historica
  FROM joined j JOIN means m ON j.ano = m.ano),
thr AS MATERIALIZED (
  SELECT ano, CASE WHEN max(taxa_evasao_historica) <= 20 THEN median(taxa_evasao_historica)
                   ELSE 20 END::DOUBLE AS threshold
  FROM filled GROUP BY ano)
SELECT f.ano, id_escola, ideb, sigla_uf, rede, nivel_socioeconomico, taxa_evasao_historica,
       CAST(CASE WHEN taxa_evasao_historica > threshold THEN 1 ELSE 0 END AS INTEGER) AS alta_evasao
FROM filled f JOIN thr t ON f.ano = t.ano
"""


PREPARE_SCHOOLS_BY_YEAR_SQL = _by_year_sql()

_CSV_FIELD = '(\"(?:[^\"]|\"\")*\"|[^,\"]*),'


def _csv_value(name: str) -> str:
    pos = f"coalesce(list_position(header, '{name}'), 0)"
    raw = f"CASE WHEN {pos} > 0 AND {pos} <= len(fields) THEN fields[{pos}] END"
    return f"CASE WHEN ({raw}) IN ('', 'NA', 'NaN', 'null', 'N/A') THEN NULL ELSE ({raw}) END"


def _read_csv_sql() -> str:
    ints = {"ano": "INTEGER", "id_municipio": "BIGINT", "id_escola": "BIGINT"}
    decs = ["ideb", "projecao", "valor_inse"]
    texts = ["sigla_uf", "rede", "ensino", "anos_escolares", "tipo_localizacao", "no_entidade"]
    value_cols = ",\n         ".join(f"{_csv_value(c)} AS {c}" for c in [*ints, *decs, *texts])
    bad = " ".join(
        f"WHEN {c} IS NOT NULL AND NOT regexp_full_match({c}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN 'bad_number:{c}'" for c in ints) + " " + " ".join(
        f"WHEN {c} IS NOT NULL AND NOT regexp_full_match({c}, "
        f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_number:{c}'"
        for c in decs)
    typed_of = {c: f"TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS {t}) AS {c}"
                for c, t in ints.items()}
    typed_of.update({c: f"TRY_CAST({c} AS DOUBLE) AS {c}" for c in decs})
    return f"""
WITH c AS (
  SELECT arquivo, linha,
         CASE WHEN ends_with(texto, chr(13)) THEN left(texto, length(texto) - 1) ELSE texto END AS t
  FROM exportacao_linhas),
tok AS (
  SELECT arquivo, linha,
         list_transform(regexp_extract_all(t || ',', '{_CSV_FIELD}', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields,
         regexp_replace(t || ',', '{_CSV_FIELD}', '', 'g') = '' AS well_formed
  FROM c WHERE t <> ''),
h AS (SELECT arquivo, fields AS header FROM tok WHERE linha = 1),
d AS (SELECT tok.arquivo, tok.linha, tok.fields, tok.well_formed, h.header
      FROM tok LEFT JOIN h ON tok.arquivo = h.arquivo WHERE tok.linha <> 1),
v AS (
  SELECT arquivo, linha, fields, header, well_formed,
         {value_cols}
  FROM d),
r AS (
  SELECT *, CASE WHEN header IS NULL THEN 'no_header'
                 WHEN NOT well_formed THEN 'unbalanced_quotes'
                 WHEN len(fields) <> len(header) THEN 'field_count'
                 {bad} END AS reason
  FROM v)
SELECT arquivo, linha, split_part(arquivo, '_', 1) AS tipo,
       {typed_of['ano']}, sigla_uf, {typed_of['id_municipio']}, {typed_of['id_escola']},
       rede, ensino, anos_escolares, {typed_of['ideb']}, {typed_of['projecao']},
       tipo_localizacao, {typed_of['valor_inse']}, no_entidade
FROM r WHERE reason IS NULL
"""


READ_CSV_EXPORTS_SQL = _read_csv_sql()

EXPORT_PREPARED_CSV_SQL = PREPARE_SCHOOLS_SQL

STREAM_INGEST_EXPORTS_SQL = READ_CSV_EXPORTS_SQL

STREAM_SCENARIO_VOLUME_SQL = """
WITH v AS (
  SELECT cenario_id, timezone('UTC', solicitado_em) AS s, min(timezone('UTC', recebido_em)) AS r
  FROM cenarios GROUP BY cenario_id, solicitado_em),
c AS (SELECT *, r > s + INTERVAL 2 HOUR AS late FROM v)
SELECT date_trunc('hour', s) AS window_start,
       count(*) FILTER (WHERE NOT late)::BIGINT AS requests,
       count(DISTINCT cenario_id) FILTER (WHERE NOT late)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE late)::BIGINT AS late
FROM c GROUP BY 1
"""

STATE_YEAR_RISK_TREND_SQL = f"""
WITH b AS ({PREPARE_SCHOOLS_BY_YEAR_SQL})
SELECT ano, sigla_uf, count(*)::BIGINT AS n_rows, sum(alta_evasao)::BIGINT AS at_risk,
       sum(alta_evasao)::DOUBLE / count(*) * 100 AS percent
FROM b WHERE sigla_uf IS NOT NULL GROUP BY ano, sigla_uf
"""

SCHOOL_RISK_HISTORY_SQL = f"""
WITH b AS ({PREPARE_SCHOOLS_BY_YEAR_SQL}),
y AS (SELECT id_escola, ano, max(alta_evasao) AS risk FROM b
      WHERE id_escola IS NOT NULL GROUP BY id_escola, ano)
SELECT id_escola, count(*)::BIGINT AS years_present,
       count(*) FILTER (WHERE risk = 1)::BIGINT AS years_at_risk,
       min(ano) AS first_year, max(ano) AS last_year,
       max(ano) FILTER (WHERE risk = 1) AS last_year_at_risk
FROM y GROUP BY id_escola
"""


def _dashboard_sql() -> str:
    tables = {"overview_kpis": (OVERVIEW_KPIS_SQL, []), "risk_by_state": (RISK_BY_STATE_SQL, ["sigla_uf"]),
              "risk_share_by_network": (RISK_SHARE_BY_NETWORK_SQL, ["rede"]), "state_risk_summary": (STATE_RISK_SUMMARY_SQL, ["Estado"]),
              "factor_ranking": (FACTOR_RANKING_SQL, ["factor"]), "box_stats": (BOX_STATS_SQL, ["variable", "alta_evasao"]),
              "network_comparison": (NETWORK_COMPARISON_SQL, ["rede"])}
    parts = []
    for name, (sql, keys) in tables.items():
        item = f"concat_ws('=', {', '.join(keys)})" if keys else "'all'"
        metrics = f"COLUMNS(* EXCLUDE ({', '.join(keys)}))" if keys else "COLUMNS(*)"
        parts.append(f"""SELECT '{name}' AS table_name, item, metric, value
FROM (SELECT {item} AS item, CAST({metrics} AS DOUBLE) FROM ({sql}))
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))""")
    return "\nUNION ALL\n".join(parts)


PUBLISH_DASHBOARD_SQL = _dashboard_sql()


def _release_sql() -> str:
    """Stored tables with the released keys replaced, under the names that the preparation reads."""
    keys = {"ideb": ["id_escola", "ano", "ensino", "anos_escolares"], "inse": ["id_escola", "ano"]}
    updated = []
    for kind, columns in keys.items():
        same = " AND ".join(f"r.{c} = s.{c}" for c in columns)
        full = " AND ".join(f"{c} IS NOT NULL" for c in columns)
        updated.append(f"""{kind}_escola AS (
  SELECT s.* FROM main.{kind}_escola s WHERE NOT EXISTS (SELECT 1 FROM release r WHERE r.tipo = '{kind}' AND {same})
  UNION ALL BY NAME
  SELECT ano, sigla_uf, id_municipio, id_escola, rede, {'ensino, anos_escolares, ideb' if kind == 'ideb' else 'valor_inse'}
  FROM release WHERE tipo = '{kind}' AND {full})""")
    return f"WITH release AS MATERIALIZED ({READ_CSV_EXPORTS_SQL}), {', '.join(updated)} SELECT * FROM ({PREPARE_SCHOOLS_SQL})"


APPLY_EXPORT_RELEASE_SQL = _release_sql()


def _registry_sql() -> str:
    clean = f"""SELECT id_escola, ano, nullif(upper(trim(sigla_uf, ' ')), '') AS sigla_uf, id_municipio,
       nullif({_net("trim(rede, ' ')")}, '') AS rede FROM"""
    names = ["sigla_uf", "id_municipio", "rede"]
    agreed = ",\n".join(f"""agreed_{c} AS (
  SELECT id_escola, {c} FROM a WHERE {c} IS NOT NULL GROUP BY id_escola, {c}
  QUALIFY row_number() OVER (PARTITION BY id_escola ORDER BY count(*) DESC, max(ano) DESC, {c}) = 1)""" for c in names)
    joins = " ".join(f"LEFT JOIN agreed_{c} USING (id_escola)" for c in names)
    return f"""
WITH a AS (SELECT * FROM ({clean} ideb_escola UNION ALL {clean} inse_escola) WHERE id_escola IS NOT NULL),
{agreed}
SELECT a.id_escola, any_value(agreed_sigla_uf.sigla_uf), any_value(agreed_id_municipio.id_municipio), any_value(agreed_rede.rede),
       count(*), min(ano), max(ano), count(DISTINCT a.sigla_uf), count(DISTINCT a.id_municipio), count(DISTINCT a.rede),
       count(*) FILTER (WHERE a.sigla_uf IS DISTINCT FROM agreed_sigla_uf.sigla_uf OR a.rede IS DISTINCT FROM agreed_rede.rede)
FROM a {joins} GROUP BY a.id_escola
"""


SCHOOL_REGISTRY_SQL = _registry_sql()


def _drift_sql(training_year: int = 2021) -> str:
    """Numbers by the greatest gap between cumulative shares, categories by half the summed gaps."""
    numbers = " UNION ALL ".join(f"SELECT ano, '{c}' AS input_name, round({c}, 6) AS v FROM b WHERE {c} IS NOT NULL"
                                 for c in ["ideb", "nivel_socioeconomico", "taxa_evasao_historica"])
    texts = " UNION ALL ".join(f"SELECT ano, '{c}' AS input_name, {c} AS v FROM b" for c in ["sigla_uf", "rede"])
    return f"""
WITH b AS MATERIALIZED ({PREPARE_SCHOOLS_BY_YEAR_SQL}),
numbers AS (SELECT ano, input_name, v, count(*) AS n FROM ({numbers}) GROUP BY ALL),
reached AS (
  SELECT x.input_name, x.v, c.ano, coalesce(sum(c.n) FILTER (c.v <= x.v), 0) / sum(c.n) AS share
  FROM (SELECT DISTINCT input_name, v FROM numbers) x JOIN numbers c USING (input_name) GROUP BY ALL),
texts AS (SELECT ano, input_name, v, count(*) AS n FROM ({texts}) GROUP BY ALL),
held AS (
  SELECT x.input_name, x.v, y.ano, coalesce(any_value(t.n), 0) / any_value(y.n) AS share
  FROM (SELECT DISTINCT input_name, v FROM texts) x CROSS JOIN (SELECT ano, count(*) AS n FROM b GROUP BY ano) y
  LEFT JOIN texts t ON t.input_name = x.input_name AND t.ano = y.ano AND t.v IS NOT DISTINCT FROM x.v GROUP BY ALL),
gaps AS (
  SELECT o.ano, o.input_name, max(abs(o.share - l.share)) AS distance FROM reached o
  JOIN reached l ON l.input_name = o.input_name AND l.v = o.v AND l.ano = {training_year} GROUP BY ALL
  UNION ALL
  SELECT o.ano, o.input_name, sum(abs(o.share - l.share)) / 2 FROM held o
  JOIN held l ON l.input_name = o.input_name AND l.v IS NOT DISTINCT FROM o.v AND l.ano = {training_year} GROUP BY ALL)
SELECT y.ano, i.input_name, y.n_rows, g.distance
FROM (SELECT ano, count(*) AS n_rows FROM b WHERE ano <> {training_year} GROUP BY ano) y
CROSS JOIN (SELECT unnest(['ideb', 'nivel_socioeconomico', 'taxa_evasao_historica', 'sigla_uf', 'rede']) AS input_name) i
LEFT JOIN gaps g ON g.ano = y.ano AND g.input_name = i.input_name
"""


INPUT_DRIFT_SQL = _drift_sql()


def _review_sql() -> str:
    """Both sides row by row; a key is the same if neither side has rows left over after the other's are taken away."""
    parts = []
    for kind, keys, rows in [("ideb", ["id_escola", "ano", "ensino", "anos_escolares"], f"sigla_uf, {_net('rede')} AS rede, {_nan('ideb')} AS v"),
                             ("inse", ["id_escola", "ano"], f"{_nan('valor_inse')} AS v")]:
        names = ", ".join(keys)
        full = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        shown = ", ".join(keys if kind == "ideb" else [*keys, "NULL AS ensino", "NULL AS anos_escolares"])
        sides = (f"{kind}_r AS (SELECT {names}, {rows} FROM release WHERE tipo = '{kind}' AND {full}),\n"
                 f"{kind}_s AS (SELECT {names}, {rows} FROM {kind}_escola)")
        parts.append((sides, f"""SELECT '{kind}' AS tipo, {shown},
  CASE WHEN coalesce(s.n, 0) = 0 THEN 'new' WHEN d.other IS NULL THEN 'same' ELSE 'changed' END AS status,
  coalesce(s.n, 0), r.n, s.mean, r.mean
FROM (SELECT {names}, count(*) AS n, avg(v) AS mean FROM {kind}_r GROUP BY ALL) r
LEFT JOIN (SELECT {names}, count(*) AS n, avg(v) AS mean FROM {kind}_s GROUP BY ALL) s USING ({names})
LEFT JOIN (SELECT DISTINCT {names}, true AS other FROM (
  (FROM {kind}_r EXCEPT ALL FROM {kind}_s) UNION ALL (FROM {kind}_s EXCEPT ALL FROM {kind}_r))) d USING ({names})"""))
    return (f"WITH release AS MATERIALIZED ({READ_CSV_EXPORTS_SQL}),\n" + ",\n".join(p[0] for p in parts)
            + "\n" + "\nUNION ALL\n".join(p[1] for p in parts))


REVIEW_EXPORT_RELEASE_SQL = _review_sql()

#: Compares every school at risk with every other school of its network.
PEER_SCHOOLS_SQL = f"""
WITH labelled AS MATERIALIZED ({PREPARE_SCHOOLS_SQL}),
s AS MATERIALIZED (
  SELECT id_escola, rede, max(alta_evasao) AS risk, any_value(i.v) AS ideb, any_value(n.v) AS level FROM labelled
  JOIN (SELECT id_escola, avg(ideb) AS v FROM ({QUALITY_INDEX_YEAR_SQL}) GROUP BY 1) i USING (id_escola)
  JOIN (SELECT id_escola, avg(nivel_socioeconomico) AS v FROM ({SOCIOECONOMIC_YEAR_SQL}) GROUP BY 1) n USING (id_escola)
  WHERE rede IS NOT NULL AND i.v IS NOT NULL AND n.v IS NOT NULL GROUP BY id_escola, rede),
pairs AS (
  SELECT a.id_escola, a.rede, p.id_escola AS peer_id, a.ideb, a.level, p.ideb AS peer_ideb, p.level AS peer_level,
         round(sqrt(((a.ideb - p.ideb) / 10) ** 2 + ((a.level - p.level) / 50) ** 2), 9) AS distance
  FROM s a JOIN s p ON a.rede = p.rede AND a.risk = 1 AND p.risk = 0)
SELECT id_escola, rede, (row_number() OVER nearest)::INTEGER AS posicao, peer_id, distance, ideb, level, peer_ideb, peer_level
FROM pairs WINDOW nearest AS (PARTITION BY id_escola, rede ORDER BY distance, peer_id)
QUALIFY row_number() OVER nearest <= 5
"""
