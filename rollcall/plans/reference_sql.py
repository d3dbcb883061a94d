"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is one standalone statement over views named after the
exports (``timeclock``, ``postings``, ``org_units``, ``leaves``) and uses
the default audit period, March 2025.  The tests run these statements in
DuckDB and compare their rows with the Spark jobs' rows, so the rules are
written a second time, independently, as plain SQL.
"""

# Lenient id: a decimal number truncated toward zero, otherwise 0.
_ID = ("(CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
       "THEN coalesce(TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT), 0) ELSE 0 END)")


def _id(c: str) -> str:
    return _ID.format(c=c)


# Day-first date: d/M/yyyy[ H:mm[:ss]] or yyyy-MM-dd[ HH:mm:ss], else null.
_PARTS = "string_split_regex({c}, '[/ :-]')"
_DATE = (
    "(CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}( \\d{{1,2}}:[0-5]\\d(:[0-5]\\d)?)?') "
    "THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', "
    "CAST({p}[3] AS INT), CAST({p}[2] AS INT), CAST({p}[1] AS INT), "
    "CAST(coalesce({p}[4], '0') AS INT), CAST(coalesce({p}[5], '0') AS INT), CAST(coalesce({p}[6], '0') AS INT)) "
    "AS TIMESTAMP) "
    "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:[0-5]\\d:[0-5]\\d)?') "
    "THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', "
    "CAST({p}[1] AS INT), CAST({p}[2] AS INT), CAST({p}[3] AS INT), "
    "CAST(coalesce({p}[4], '0') AS INT), CAST(coalesce({p}[5], '0') AS INT), CAST(coalesce({p}[6], '0') AS INT)) "
    "AS TIMESTAMP) END)")


def _date(c: str) -> str:
    return _DATE.format(c=c, p=_PARTS.format(c=c))


# Hours above 23 are not a time of day.
def _day_first(c: str) -> str:
    return (f"(CASE WHEN CAST(coalesce(string_split_regex({c}, '[/ :-]')[4], '0') AS INT) <= 23 "
            f"THEN {_date(c)} END)")


def _code(c: str) -> str:
    """Strict integer code: digits with an optional sign, padded by white space."""
    return (f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?\\d+\\s*') "
            f"THEN TRY_CAST(trim({c}, ' \t\n\r') AS BIGINT) END)")


# Unicode white space, the no-break spaces included.
_WS = "[\\t\\n\\x0B\\f\\r \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

# Region rules in priority order, as (keywords, region).
_RULES = (
    (("PRIMAVERA DO LESTE",), "DRE PRIMAVERA DO LESTE"),
    (("CUIABA", "CUIABÁ", "VARZEA GRANDE"), "DRE METROPOLITANA"),
    (("ALTA FLORESTA",), "DRE ALTA FLORESTA"),
    (("CONFRESA",), "DRE CONFRESA"),
    (("CACERES", "CÁCERES"), "DRE CACERES"),
    (("PONTES E LACERDA", "DREPLC"), "DRE PONTES E LACERDA"),
    (("TANGARÁ DA SERRA", "TANGARA DA SERRA"), "DRE TANGARA DA SERRA"),
    (("RONDONOPOLIS", "RONDONÓPOLIS"), "DRE RONDONOPOLIS"),
    (("QUERENCIA", "BARRA DO GARÇAS", "DREBG", "BARRA DO GARCAS"), "DRE BARRA DO GARCAS"),
    (("DREDIAM", "DIAMANTINO"), "DRE DIAMANTINO"),
    (("JUINA", "DREJUI"), "DRE JUINA"),
    (("MATUPÁ", "MATUPA"), "DRE MATUPA"),
    (("SINOP", "DRESNP"), "DRE SINOP"),
)


def _region(c: str) -> str:
    arms = " ".join(
        "WHEN " + " OR ".join(f"contains(upper({c}), '{k}')" for k in keys) + f" THEN '{region}'"
        for keys, region in _RULES)
    return f"(CASE WHEN {c} IS NULL THEN NULL {arms} ELSE 'ORGAO CENTRAL' END)"


CLEAN_TIMECLOCK_SQL = f"""
SELECT CAST(source_order AS BIGINT) AS source_order, export_name, setor, nome,
       {_id('matricula')} AS matricula, {_id('vinculo')} AS vinculo, mf,
       {_day_first('data_frequencia')} AS data_frequencia, hora_executada, saldo_faltante
FROM timeclock
"""

CLEAN_LEAVES_SQL = f"""
SELECT CAST(source_order AS BIGINT) AS source_order, {_id('func')} AS matricula, {_id('vinc')} AS vinculo, tipo,
       {_day_first('data_inicial')} AS data_inicial, {_day_first('data_final')} AS data_final
FROM leaves
"""

POSTED_ABSENCES_SQL = f"""
WITH kept AS (
  SELECT {_id('numfunc')} AS matricula, {_id('numvinc')} AS vinculo, {_day_first('dtini')} AS data_frequencia,
         frequencia,
         CASE WHEN regexp_full_match(quantidade, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
              THEN TRY_CAST(trim(quantidade) AS DOUBLE) END AS amount,
         CAST(source_order AS BIGINT) AS source_order
  FROM postings
  WHERE frequencia IN ('8 - FALTA INJUSTIFICADA', '34 - FALTA INJUSTIFICADA PROPORCIONAL')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY matricula, vinculo, data_frequencia ORDER BY source_order) AS rn
  FROM kept
)
SELECT matricula, vinculo, data_frequencia, frequencia,
       CASE WHEN frequencia = '34 - FALTA INJUSTIFICADA PROPORCIONAL' THEN amount / 60 ELSE amount END AS qtd,
       source_order
FROM ranked WHERE rn = 1
"""

UNJUSTIFIED_IN_PERIOD_SQL = f"""
SELECT * FROM ({CLEAN_TIMECLOCK_SQL}) t
WHERE contains(mf, 'INJUSTIFICADA')
  AND data_frequencia BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'
"""

UNPOSTED_ABSENCES_SQL = f"""
SELECT u.* FROM ({UNJUSTIFIED_IN_PERIOD_SQL}) u
WHERE NOT EXISTS (
  SELECT 1 FROM ({POSTED_ABSENCES_SQL}) p
  WHERE p.matricula = u.matricula AND p.vinculo = u.vinculo AND p.data_frequencia = u.data_frequencia)
"""

UNIT_CODE_CANDIDATES_SQL = f"""
SELECT * FROM (
  SELECT CAST(source_order AS BIGINT) AS source_order, 'cod_lotacao_seap' AS code_column,
         {_code('cod_lotacao_seap')} AS cod_setor, dre, municipio, lotacao
  FROM org_units WHERE tp_lotacao IS DISTINCT FROM 'PREFEITURA MUNICIPAL'
  UNION ALL
  SELECT CAST(source_order AS BIGINT), 'cod_lotacao', {_code('cod_lotacao')}, dre, municipio, lotacao
  FROM org_units WHERE tp_lotacao IS DISTINCT FROM 'PREFEITURA MUNICIPAL'
) WHERE cod_setor IS NOT NULL
"""

SECTOR_DIMENSION_SQL = f"""
SELECT cod_setor, dre, municipio, lotacao, code_column, source_order FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_setor
           ORDER BY CASE WHEN code_column = 'cod_lotacao_seap' THEN 0 ELSE 1 END, source_order) AS rn
  FROM ({UNIT_CODE_CANDIDATES_SQL})
) WHERE rn = 1
"""

_PLACED = f"""
WITH u AS ({UNPOSTED_ABSENCES_SQL}),
dim AS ({SECTOR_DIMENSION_SQL}),
k AS (
  SELECT u.*,
         CASE WHEN setor IS NULL THEN NULL WHEN regexp_matches(setor, '^[0-9]') THEN 'school' ELSE 'admin' END AS kind,
         CASE WHEN regexp_matches(setor, '^[0-9]') THEN {_code("split_part(setor, '-', 1)")} END AS code,
         CASE WHEN regexp_matches(setor, '^[0-9]') AND strpos(setor, '-') > 0
              THEN substr(setor, strpos(setor, '-') + 1) END AS descr
  FROM u
),
placed AS (
  SELECT k.*,
         CASE WHEN kind IS NULL THEN 'null_sector'
              WHEN kind = 'school' AND code IS NULL THEN 'bad_code'
              WHEN kind = 'school' AND dim.dre IS NULL THEN 'no_region'
              ELSE 'ok' END AS status,
         CASE WHEN kind = 'school' THEN dim.dre ELSE {_region('k.setor')} END AS dre,
         CASE WHEN kind = 'school' THEN dim.municipio END AS municipio,
         CASE WHEN kind = 'school' THEN CAST(code AS VARCHAR) || ' - ' || descr
              ELSE regexp_replace(k.setor, '^{_WS}+|{_WS}+$', '', 'g') END AS unit
  FROM k LEFT JOIN dim ON k.code = dim.cod_setor
)
"""

AUDIT_REPORT_SQL = _PLACED + """
SELECT DISTINCT
  substr(CASE WHEN kind = 'school' THEN replace(dre, 'DRE', 'ESCOLA') ELSE dre END, 1, 31) AS sheet,
  kind, dre, municipio, unit, nome, matricula, vinculo, mf, data_frequencia, saldo_faltante
FROM placed WHERE status = 'ok'
"""

AUDIT_REJECTS_SQL = _PLACED + """
SELECT DISTINCT status AS reason, setor, nome, matricula, vinculo, mf, data_frequencia, saldo_faltante
FROM placed WHERE status <> 'ok'
"""

LEAVE_CHECK_SQL = f"""
WITH r AS ({AUDIT_REPORT_SQL}),
l AS ({CLEAN_LEAVES_SQL}),
pts AS (SELECT DISTINCT matricula, vinculo, data_frequencia FROM r),
lab AS (
  SELECT p.matricula, p.vinculo, p.data_frequencia, min(struct_pack(o := l.source_order, t := l.tipo)).t AS licenca
  FROM pts p JOIN l ON p.matricula = l.matricula AND p.vinculo = l.vinculo
   AND l.data_inicial IS NOT NULL AND l.data_final IS NOT NULL
   AND l.data_inicial <= p.data_frequencia AND p.data_frequencia <= l.data_final
  GROUP BY ALL
)
SELECT r.*, lab.licenca FROM r LEFT JOIN lab
  ON r.matricula = lab.matricula AND r.vinculo = lab.vinculo AND r.data_frequencia = lab.data_frequencia
"""

_TC = f"({CLEAN_TIMECLOCK_SQL})"
_PERIOD = "BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'"

POSTED_UNJUSTIFIED_ABSENCES_SQL = f"""
SELECT u.*, p.frequencia, p.qtd FROM ({UNJUSTIFIED_IN_PERIOD_SQL}) u
JOIN ({POSTED_ABSENCES_SQL}) p
  ON p.matricula = u.matricula AND p.vinculo = u.vinculo AND p.data_frequencia = u.data_frequencia
"""

POSTINGS_WITHOUT_ABSENCE_SQL = f"""
SELECT p.* FROM ({POSTED_ABSENCES_SQL}) p
WHERE p.data_frequencia {_PERIOD}
  AND NOT EXISTS (SELECT 1 FROM ({UNJUSTIFIED_IN_PERIOD_SQL}) u
                  WHERE p.matricula = u.matricula AND p.vinculo = u.vinculo
                    AND p.data_frequencia = u.data_frequencia)
"""

REGION_OF_SECTOR_SQL = f"""
SELECT setor, {_region('setor')} AS dre, regexp_replace(setor, '^{_WS}+|{_WS}+$', '', 'g') AS unit
FROM (SELECT DISTINCT setor FROM timeclock WHERE setor IS NOT NULL AND NOT regexp_matches(setor, '^[0-9]'))
"""

DEFAULT_REGION_SECTORS_SQL = f"""
SELECT setor, count(*) AS lines FROM timeclock
WHERE setor IS NOT NULL AND NOT regexp_matches(setor, '^[0-9]') AND {_region('setor')} = 'ORGAO CENTRAL'
GROUP BY setor
"""

SCHOOL_SECTOR_LOOKUP_SQL = f"""
WITH s AS (
  SELECT setor, {_code("split_part(setor, '-', 1)")} AS cod_setor,
         CASE WHEN strpos(setor, '-') > 0 THEN substr(setor, strpos(setor, '-') + 1) END AS descricao
  FROM (SELECT DISTINCT setor FROM timeclock WHERE regexp_matches(setor, '^[0-9]'))
)
SELECT s.setor, s.cod_setor, s.descricao, CAST(s.cod_setor AS VARCHAR) || ' - ' || s.descricao AS unit,
       d.dre, d.municipio,
       CASE WHEN s.cod_setor IS NULL THEN 'bad_code' WHEN d.dre IS NULL THEN 'no_region' ELSE 'ok' END AS status
FROM s LEFT JOIN ({SECTOR_DIMENSION_SQL}) d ON s.cod_setor = d.cod_setor
"""

SHEET_INDEX_SQL = f"""
SELECT dre, kind, sheet,
       CAST(row_number() OVER (ORDER BY dre COLLATE "C", CASE WHEN kind = 'school' THEN 0 ELSE 1 END) AS INT)
         AS position
FROM (SELECT DISTINCT dre, kind, sheet FROM ({AUDIT_REPORT_SQL}))
"""

REGION_LIST_SQL = f"SELECT DISTINCT dre FROM ({AUDIT_REPORT_SQL}) WHERE dre IS NOT NULL"

LEAVE_COUNTS_SQL = f"""
SELECT sheet, count(*) AS rows, count(licenca) AS covered FROM ({LEAVE_CHECK_SQL}) GROUP BY sheet
UNION ALL
SELECT NULL, count(*), count(licenca) FROM ({LEAVE_CHECK_SQL})
"""

LEAVE_COVER_BY_TYPE_SQL = f"""
SELECT dre, kind, licenca, count(*) AS rows FROM ({LEAVE_CHECK_SQL}) WHERE licenca IS NOT NULL
GROUP BY dre, kind, licenca
"""

FALSE_ABSENCES_SQL = f"SELECT * FROM ({LEAVE_CHECK_SQL}) WHERE licenca IS NOT NULL"

ABSENCES_TO_POST_SQL = f"SELECT * EXCLUDE (licenca) FROM ({LEAVE_CHECK_SQL}) WHERE licenca IS NULL"

RELEVANT_LEAVES_SQL = f"""
SELECT * FROM ({CLEAN_LEAVES_SQL}) l
WHERE l.matricula IN (SELECT matricula FROM ({AUDIT_REPORT_SQL}))
"""

ABSENCES_BY_REGION_DAY_SQL = f"""
SELECT dre, kind, CAST(data_frequencia AS DATE) AS day, count(*) AS rows,
       count(DISTINCT (matricula, vinculo)) AS jobs
FROM ({AUDIT_REPORT_SQL}) GROUP BY ALL
"""

JOB_ABSENCE_TOTALS_SQL = f"""
SELECT matricula, vinculo, count(*) AS absences, count(DISTINCT data_frequencia) AS days,
       count(licenca) AS covered, min(data_frequencia) AS first_day, max(data_frequencia) AS last_day,
       count(DISTINCT dre) AS regions
FROM ({LEAVE_CHECK_SQL}) GROUP BY matricula, vinculo
"""

TOP_UNITS_BY_ABSENCES_SQL = f"""
SELECT dre, CAST(rank AS INT) AS rank, kind, unit, rows FROM (
  SELECT dre, kind, unit, rows,
         row_number() OVER (PARTITION BY dre ORDER BY rows DESC, kind, unit COLLATE "C" NULLS LAST) AS rank
  FROM (SELECT dre, kind, unit, count(*) AS rows FROM ({AUDIT_REPORT_SQL}) GROUP BY ALL)
) WHERE rank <= 10
"""

REPORT_SUMMARY_SQL = f"""
WITH r AS ({AUDIT_REPORT_SQL})
SELECT (SELECT count(DISTINCT dre) FROM r) AS regions,
       (SELECT count(*) FROM (SELECT DISTINCT dre, kind FROM r)) AS sheets,
       (SELECT count(*) FROM r) AS rows,
       (SELECT count(*) FROM r WHERE kind = 'school') AS school_rows,
       (SELECT count(*) FROM r WHERE kind = 'admin') AS admin_rows,
       (SELECT count(*) FROM ({AUDIT_REJECTS_SQL})) AS rejects,
       (SELECT count(licenca) FROM ({LEAVE_CHECK_SQL})) AS covered
"""

ID_TEXT_VALUES_SQL = f"""
SELECT text, {_id('text')} AS value FROM (
  SELECT matricula AS text FROM timeclock UNION SELECT vinculo FROM timeclock
  UNION SELECT numfunc FROM postings UNION SELECT numvinc FROM postings
  UNION SELECT func FROM leaves UNION SELECT vinc FROM leaves
) WHERE text IS NOT NULL
"""

DAY_FIRST_DATES_SQL = f"""
SELECT text, {_day_first('text')} AS parsed FROM (
  SELECT data_frequencia AS text FROM timeclock UNION SELECT dtini FROM postings
  UNION SELECT data_inicial FROM leaves UNION SELECT data_final FROM leaves
) WHERE text IS NOT NULL
"""

TIMECLOCK_QUALITY_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY setor, nome, matricula, vinculo, mf, data_frequencia,
                                            hora_executada, saldo_faltante ORDER BY source_order) AS copy_no
  FROM timeclock
)
SELECT export_name, count(*) AS lines,
       count(*) FILTER (WHERE {_id('matricula')} = 0) AS bad_matricula,
       count(*) FILTER (WHERE {_id('vinculo')} = 0) AS bad_vinculo,
       count(*) FILTER (WHERE data_frequencia IS NULL) AS null_date,
       count(*) FILTER (WHERE data_frequencia IS NOT NULL AND {_day_first('data_frequencia')} IS NULL) AS bad_date,
       count(*) FILTER (WHERE mf IS NULL) AS null_mf,
       count(*) FILTER (WHERE setor IS NULL) AS null_setor,
       count(*) FILTER (WHERE copy_no > 1) AS repeated
FROM t GROUP BY export_name
"""

REPEATED_TIMECLOCK_LINES_SQL = """
SELECT setor, nome, matricula, vinculo, mf, data_frequencia, hora_executada, saldo_faltante,
       count(*) AS copies, min(source_order) AS first_order, list_sort(list(DISTINCT export_name)) AS exports
FROM timeclock
GROUP BY setor, nome, matricula, vinculo, mf, data_frequencia, hora_executada, saldo_faltante
HAVING count(*) >= 2
"""

POSTINGS_QUALITY_SQL = f"""
WITH p AS (
  SELECT *, frequencia IN ('8 - FALTA INJUSTIFICADA', '34 - FALTA INJUSTIFICADA PROPORCIONAL') AS kept
  FROM postings
)
SELECT count(*) AS rows, count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE frequencia IS NOT NULL AND NOT kept) AS other_code,
       count(*) FILTER (WHERE frequencia IS NULL) AS null_code,
       count(*) FILTER (WHERE kept AND {_day_first('dtini')} IS NULL) AS bad_date,
       count(*) FILTER (WHERE kept AND NOT coalesce(regexp_full_match(quantidade,
           '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*'), FALSE)) AS bad_quantity,
       count(*) FILTER (WHERE kept) - (SELECT count(*) FROM ({POSTED_ABSENCES_SQL})) AS repeated_keys
FROM p
"""

LEAVE_QUALITY_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY func, vinc, tipo, data_inicial, data_final ORDER BY source_order) AS n,
         {_day_first('data_inicial')} AS s, {_day_first('data_final')} AS e
  FROM leaves
)
SELECT count(*) AS rows, count(*) FILTER (WHERE s IS NULL) AS null_start, count(*) FILTER (WHERE e IS NULL) AS null_end,
       count(*) FILTER (WHERE e < s) AS reversed,
       count(*) FILTER (WHERE func IS NULL OR vinc IS NULL OR {_id('func')} = 0 OR {_id('vinc')} = 0) AS bad_id,
       count(*) FILTER (WHERE tipo IS NULL) AS null_tipo, count(*) FILTER (WHERE n > 1) AS repeated
FROM l
"""

OVERLAPPING_LEAVES_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LEAVES_SQL})
           WHERE data_inicial IS NOT NULL AND data_final IS NOT NULL AND data_inicial <= data_final)
SELECT a.matricula, a.vinculo, a.source_order AS first_order, b.source_order AS second_order,
       a.tipo AS first_tipo, b.tipo AS second_tipo,
       greatest(a.data_inicial, b.data_inicial) AS overlap_start, least(a.data_final, b.data_final) AS overlap_end
FROM l a JOIN l b ON a.matricula = b.matricula AND a.vinculo = b.vinculo AND a.source_order < b.source_order
 AND greatest(a.data_inicial, b.data_inicial) <= least(a.data_final, b.data_final)
"""

POSTED_ABSENCES_ON_LEAVE_SQL = f"""
WITH p AS (SELECT * FROM ({POSTED_ABSENCES_SQL}) WHERE data_frequencia {_PERIOD}),
l AS ({CLEAN_LEAVES_SQL})
SELECT p.matricula, p.vinculo, p.data_frequencia, p.frequencia, p.qtd,
       min(struct_pack(o := l.source_order, t := l.tipo)).t AS licenca
FROM p JOIN l ON p.matricula = l.matricula AND p.vinculo = l.vinculo
 AND l.data_inicial IS NOT NULL AND l.data_final IS NOT NULL
 AND l.data_inicial <= p.data_frequencia AND p.data_frequencia <= l.data_final
GROUP BY ALL
"""

MULTI_TYPE_LEAVE_COVER_SQL = f"""
WITH r AS ({AUDIT_REPORT_SQL}), l AS ({CLEAN_LEAVES_SQL}),
t AS (
  SELECT p.matricula, p.vinculo, p.data_frequencia, list_sort(list(DISTINCT l.tipo)) AS leave_types
  FROM (SELECT DISTINCT matricula, vinculo, data_frequencia FROM r) p
  JOIN l ON p.matricula = l.matricula AND p.vinculo = l.vinculo AND l.tipo IS NOT NULL
   AND l.data_inicial IS NOT NULL AND l.data_final IS NOT NULL
   AND l.data_inicial <= p.data_frequencia AND p.data_frequencia <= l.data_final
  GROUP BY ALL
)
SELECT r.* EXCLUDE (sheet), t.leave_types FROM r JOIN t
  ON r.matricula = t.matricula AND r.vinculo = t.vinculo AND r.data_frequencia = t.data_frequencia
WHERE len(t.leave_types) >= 2
"""

POSTING_RATE_BY_MONTH_SQL = f"""
WITH t AS (SELECT * FROM {_TC} WHERE contains(mf, 'INJUSTIFICADA') AND data_frequencia IS NOT NULL),
m AS (
  SELECT CAST(date_trunc('month', t.data_frequencia) AS DATE) AS month,
         CASE WHEN setor IS NULL THEN 'none' WHEN regexp_matches(setor, '^[0-9]') THEN 'school' ELSE 'admin' END
           AS kind,
         p.matricula IS NOT NULL AS posted
  FROM t LEFT JOIN ({POSTED_ABSENCES_SQL}) p
    ON p.matricula = t.matricula AND p.vinculo = t.vinculo AND p.data_frequencia = t.data_frequencia
)
SELECT month, kind, count(*) AS lines, count(*) FILTER (WHERE posted) AS posted,
       count(*) FILTER (WHERE NOT posted) AS unposted, count(*) FILTER (WHERE posted) / count(*) AS rate
FROM m GROUP BY month, kind
"""

SECTOR_CODE_COLLISIONS_SQL = f"""
WITH c AS (SELECT *, CASE WHEN code_column = 'cod_lotacao_seap' THEN 0 ELSE 1 END AS pr
           FROM ({UNIT_CODE_CANDIDATES_SQL}))
SELECT cod_setor, count(*) AS candidates, count(DISTINCT (dre, municipio, lotacao)) AS variants,
       min(struct_pack(p := pr, o := source_order, c := code_column)).o AS winner_source_order,
       min(struct_pack(p := pr, o := source_order, c := code_column)).c AS winner_column
FROM c GROUP BY cod_setor HAVING count(*) >= 2
"""

JOBS_IN_SEVERAL_SECTORS_SQL = f"""
WITH t AS (SELECT * FROM {_TC} WHERE data_frequencia {_PERIOD})
SELECT matricula, vinculo, list_sort(list(DISTINCT setor) FILTER (WHERE setor IS NOT NULL)) AS sectors,
       count(*) AS lines
FROM t GROUP BY matricula, vinculo
HAVING count(DISTINCT setor) >= 2
"""

LEAVE_SPANS_SQL = f"""
WITH l AS (SELECT matricula, vinculo, data_inicial AS s, data_final AS e FROM ({CLEAN_LEAVES_SQL})
           WHERE data_inicial IS NOT NULL AND data_final IS NOT NULL AND data_inicial <= data_final),
m AS (SELECT *, max(e) OVER (PARTITION BY matricula, vinculo ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM l),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY matricula, vinculo ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS span FROM m)
SELECT matricula, vinculo, min(s) AS span_start, max(e) AS span_end, count(*) AS leaves
FROM g GROUP BY matricula, vinculo, span
"""

ABSENCE_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT matricula, vinculo, CAST(data_frequencia AS DATE) AS day FROM ({AUDIT_REPORT_SQL})),
p AS (SELECT *, lag(day) OVER (PARTITION BY matricula, vinculo ORDER BY day) AS prev FROM d),
f AS (SELECT *, CASE WHEN prev IS NULL THEN 1
                     WHEN day - prev = 1 THEN 0
                     WHEN day - prev = 2 AND dayofweek(prev + 1) IN (0, 6) THEN 0
                     WHEN day - prev = 3 AND dayofweek(prev + 1) = 6 THEN 0
                     ELSE 1 END AS starts FROM p),
r AS (SELECT *, sum(starts) OVER (PARTITION BY matricula, vinculo ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT matricula, vinculo, min(day) AS streak_start, max(day) AS streak_end, CAST(count(*) AS INT) AS days
FROM r GROUP BY matricula, vinculo, run
"""

COLUMN_WIDTH_PROFILE_SQL = f"""
WITH c AS ({LEAVE_CHECK_SQL}),
v AS (
  SELECT sheet, name AS column_name, value FROM (
    SELECT sheet,
           dre, municipio, unit, nome,
           CASE WHEN matricula <> 0 THEN CAST(matricula AS VARCHAR) END AS matricula,
           CASE WHEN vinculo <> 0 THEN CAST(vinculo AS VARCHAR) END AS vinculo,
           mf, strftime(data_frequencia, '%Y-%m-%d %H:%M:%S') AS data_frequencia, saldo_faltante, licenca
    FROM c
  ) UNPIVOT INCLUDE NULLS (value FOR name IN (dre, municipio, unit, nome, matricula, vinculo, mf, data_frequencia,
                                              saldo_faltante, licenca))
),
m AS (SELECT sheet, column_name, max(length(value)) FILTER (WHERE value <> '') AS longest FROM v GROUP BY ALL)
SELECT sheet, column_name, CAST(greatest(coalesce(longest, 0), length(column_name)) AS INT) AS max_length,
       CAST(greatest(coalesce(longest, 0), length(column_name)) + 2 AS DOUBLE) * 1.2 AS width
FROM m
"""

_MONTHLY_UNPOSTED = f"""
SELECT t.*, CAST(date_trunc('month', t.data_frequencia) AS DATE) AS month FROM {_TC} t
WHERE contains(t.mf, 'INJUSTIFICADA') AND t.data_frequencia IS NOT NULL
  AND t.data_frequencia <= CAST(last_day(CAST(t.data_frequencia AS DATE)) AS TIMESTAMP)
  AND NOT EXISTS (SELECT 1 FROM ({POSTED_ABSENCES_SQL}) p
                  WHERE p.matricula = t.matricula AND p.vinculo = t.vinculo
                    AND p.data_frequencia = t.data_frequencia)
"""

MONTHLY_AUDIT_REPORT_SQL = _PLACED.replace(f"WITH u AS ({UNPOSTED_ABSENCES_SQL}),",
                                           f"WITH u AS ({_MONTHLY_UNPOSTED}),") + """
SELECT DISTINCT month,
  substr(CASE WHEN kind = 'school' THEN replace(dre, 'DRE', 'ESCOLA') ELSE dre END, 1, 31) AS sheet,
  kind, dre, municipio, unit, nome, matricula, vinculo, mf, data_frequencia, saldo_faltante
FROM placed WHERE status = 'ok'
"""

POSTING_DELAY_SQL = f"""
WITH p AS (SELECT CAST(source_order AS BIGINT) AS source_order, {_id('numfunc')} AS matricula,
                  {_id('numvinc')} AS vinculo, {_day_first('dtini')} AS data_frequencia
           FROM postings
           WHERE frequencia IN ('8 - FALTA INJUSTIFICADA', '34 - FALTA INJUSTIFICADA PROPORCIONAL')),
t AS (SELECT source_order, {_day_first('lancado_em')} AS posted_at FROM posting_times)
SELECT p.*, posted_at,
       CAST(date_diff('day', CAST(data_frequencia AS DATE), CAST(posted_at AS DATE)) AS INT) AS delay_days
FROM p LEFT JOIN t USING (source_order)
WHERE (matricula, vinculo, data_frequencia) IN
      (SELECT (matricula, vinculo, data_frequencia) FROM ({UNJUSTIFIED_IN_PERIOD_SQL}))
"""

_ALL_PLACED = _PLACED.replace(f"WITH u AS ({UNPOSTED_ABSENCES_SQL}),", f"WITH u AS ({UNJUSTIFIED_IN_PERIOD_SQL}),")

# Every absence is compared with every day up to the end of April 2025.
POSTING_BACKLOG_SQL = _ALL_PLACED + f"""
, d AS (SELECT matricula, vinculo, data_frequencia, CAST(min(posted_at) AS DATE) AS closes
        FROM ({POSTING_DELAY_SQL}) GROUP BY ALL),
a AS (SELECT DISTINCT kind, dre, matricula, vinculo, data_frequencia FROM placed WHERE status = 'ok'),
o AS (SELECT kind, dre, CAST(data_frequencia AS DATE) AS opens, closes
      FROM a LEFT JOIN d USING (matricula, vinculo, data_frequencia)
      WHERE d.matricula IS NULL OR closes IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-04-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT kind, dre, day, count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS open
FROM o, days GROUP BY ALL
"""

MISPOSTED_ABSENCES_SQL = f"""
WITH r AS ({AUDIT_REPORT_SQL}), p AS ({POSTED_ABSENCES_SQL}), c AS ({CLEAN_TIMECLOCK_SQL})
SELECT r.*, p.vinculo AS posted_vinculo, p.data_frequencia AS posted_day, p.frequencia
FROM r JOIN p ON r.matricula = p.matricula AND r.matricula <> 0
             AND CAST(r.data_frequencia AS DATE) = CAST(p.data_frequencia AS DATE)
WHERE NOT EXISTS (SELECT 1 FROM c WHERE contains(c.mf, 'INJUSTIFICADA') AND c.matricula = p.matricula
                                   AND c.vinculo = p.vinculo AND c.data_frequencia = p.data_frequencia)
"""


def _name(c: str) -> str:
    """A name without regard to letter case and outer white space."""
    return f"upper(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"


REJECT_UNIT_CANDIDATES_SQL = f"""
WITH s AS (SELECT setor, reason, count(*) AS rejects FROM ({AUDIT_REJECTS_SQL})
           WHERE reason IN ('bad_code', 'no_region') GROUP BY ALL),
n AS (SELECT *, CASE WHEN strpos(setor, '-') > 0 THEN substr(setor, strpos(setor, '-') + 1) END AS name FROM s)
SELECT setor, reason, rejects, source_order, tp_lotacao, lotacao, dre, municipio, cod_lotacao_seap, cod_lotacao
FROM n LEFT JOIN org_units ON {_name('name')} = {_name('lotacao')}
"""


def _minutes(c: str) -> str:
    """Minutes of an H:MM text."""
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-5][0-9]') "
            f"THEN CAST(split_part({c}, ':', 1) AS INT) * 60 + CAST(split_part({c}, ':', 2) AS INT) END)")


LEAVES_WITH_WORK_SQL = f"""
SELECT l.*, count(DISTINCT CAST(t.data_frequencia AS DATE)) AS worked_days,
       CAST(min(t.data_frequencia) AS DATE) AS first_worked, CAST(max(t.data_frequencia) AS DATE) AS last_worked
FROM ({CLEAN_LEAVES_SQL}) l JOIN {_TC} t
  ON l.matricula = t.matricula AND l.vinculo = t.vinculo AND l.matricula <> 0 AND l.vinculo <> 0
 AND t.data_frequencia BETWEEN l.data_inicial AND l.data_final AND {_minutes('t.hora_executada')} > 0
GROUP BY ALL
"""

# At least 20 absence days within 180 calendar days.
HABITUAL_ABSENCE_SQL = f"""
WITH l AS ({CLEAN_LEAVES_SQL}),
d AS (SELECT DISTINCT matricula, vinculo, CAST(data_frequencia AS DATE) AS day FROM {_TC} t
      WHERE contains(mf, 'INJUSTIFICADA') AND data_frequencia IS NOT NULL AND matricula <> 0 AND vinculo <> 0
        AND NOT EXISTS (SELECT 1 FROM l WHERE l.matricula = t.matricula AND l.vinculo = t.vinculo
                          AND t.data_frequencia BETWEEN l.data_inicial AND l.data_final)),
c AS (SELECT a.matricula, a.vinculo, a.day, count(*) AS n FROM d a JOIN d b
        ON a.matricula = b.matricula AND a.vinculo = b.vinculo AND b.day BETWEEN a.day - 179 AND a.day
      GROUP BY ALL)
SELECT matricula, vinculo, min(day) AS reached_on, max(n) AS most, arg_min(day, (-n, day)) AS most_on
FROM c WHERE n >= 20 GROUP BY ALL
"""

RECOVERED_JOB_IDS_SQL = f"""
WITH t AS (SELECT source_order, setor, matricula, vinculo, nullif({_name('nome')}, '') AS name FROM {_TC}),
j AS (SELECT DISTINCT setor, name, matricula, vinculo FROM t WHERE matricula <> 0 AND vinculo <> 0)
SELECT t.source_order, count(j.matricula) AS candidates,
       CASE WHEN count(j.matricula) = 1 THEN min(j.matricula) END AS matricula,
       CASE WHEN count(j.matricula) = 1 THEN min(j.vinculo) END AS vinculo
FROM t LEFT JOIN j ON t.setor = j.setor AND t.name = j.name
                  AND t.matricula IN (0, j.matricula) AND t.vinculo IN (0, j.vinculo)
WHERE t.matricula = 0 OR t.vinculo = 0
GROUP BY t.source_order
"""

POSTED_AMOUNT_DIFFERENCES_SQL = f"""
WITH p AS (SELECT a.source_order, matricula, vinculo, data_frequencia, TRY_CAST(trim(quantidade) AS DOUBLE) AS posted_minutes
           FROM ({POSTED_ABSENCES_SQL}) a JOIN postings USING (source_order)
           WHERE a.frequencia = '34 - FALTA INJUSTIFICADA PROPORCIONAL' AND a.qtd IS NOT NULL
             AND matricula <> 0 AND vinculo <> 0),
c AS (SELECT matricula, vinculo, data_frequencia, list_sort(list(DISTINCT {_minutes('saldo_faltante')})) AS clock_minutes
      FROM ({UNJUSTIFIED_IN_PERIOD_SQL}) WHERE {_minutes('saldo_faltante')} IS NOT NULL GROUP BY ALL)
SELECT * FROM p JOIN c USING (matricula, vinculo, data_frequencia) WHERE NOT list_contains(clock_minutes, posted_minutes)
"""

POSTINGS_TO_IMPORT_SQL = f"""
WITH g AS (SELECT matricula, vinculo, data_frequencia AS day, bool_and(contains(mf, 'PROPORCIONAL')) AS part,
                  max({_minutes('saldo_faltante')}) AS minutes
           FROM ({ABSENCES_TO_POST_SQL}) WHERE matricula <> 0 AND vinculo <> 0 GROUP BY ALL)
SELECT matricula AS numfunc, vinculo AS numvinc, replace(strftime(day, '%d/%m/%Y %H:%M:%S'), ' 00:00:00', '') AS dtini,
       CASE WHEN part THEN '34 - FALTA INJUSTIFICADA PROPORCIONAL' ELSE '8 - FALTA INJUSTIFICADA' END AS frequencia,
       CASE WHEN part THEN minutes ELSE 1 END AS quantidade
FROM g
"""
