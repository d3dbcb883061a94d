"""Column lists of the exports and of the report."""

# Raw exports as received; every column but source_order is text.
TIMECLOCK_COLUMNS = ["source_order", "export_name", "setor", "nome", "matricula", "vinculo", "mf",
                     "data_frequencia", "hora_executada", "saldo_faltante"]
POSTINGS_COLUMNS = ["source_order", "numfunc", "numvinc", "dtini", "frequencia", "quantidade"]
ORG_UNITS_COLUMNS = ["source_order", "tp_lotacao", "dre", "municipio", "lotacao", "cod_lotacao_seap",
                     "cod_lotacao"]
LEAVES_COLUMNS = ["source_order", "func", "vinc", "tipo", "data_inicial", "data_final"]
POSTING_TIMES_COLUMNS = ["source_order", "lancado_em"]
EXPORT_FILES_COLUMNS = ["file_name", "content"]

EXPORTS = {
    "timeclock": TIMECLOCK_COLUMNS,
    "postings": POSTINGS_COLUMNS,
    "org_units": ORG_UNITS_COLUMNS,
    "leaves": LEAVES_COLUMNS,
    "posting_times": POSTING_TIMES_COLUMNS,
    "export_files": EXPORT_FILES_COLUMNS,
}

# Columns that identify a job and a day.
JOB_KEYS = ["matricula", "vinculo"]
ABSENCE_KEYS = ["matricula", "vinculo", "data_frequencia"]

# Report of unposted absences, one row per distinct absence and unit.
REPORT_COLUMNS = ["sheet", "kind", "dre", "municipio", "unit", "nome", "matricula", "vinculo", "mf",
                  "data_frequencia", "saldo_faltante"]
REPORT_KEY = [c for c in REPORT_COLUMNS if c != "sheet"]
ANNOTATED_COLUMNS = REPORT_COLUMNS + ["licenca"]
REJECT_COLUMNS = ["reason", "setor", "nome", "matricula", "vinculo", "mf", "data_frequencia",
                  "saldo_faltante"]
