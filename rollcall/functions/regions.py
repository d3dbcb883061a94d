"""Ordered keyword rules that assign an administrative sector to a region."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region rules in priority order: the first rule with a keyword contained in
# the upper-cased sector text wins.  Accents are not folded, so for example
# VÁRZEA GRANDE, QUERÊNCIA and JUÍNA match no rule.
REGION_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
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
# Region of a sector that no rule recognises: the central office.
DEFAULT_REGION = "ORGAO CENTRAL"


def classify_region(text: Column | str, rules=REGION_RULES, default: str = DEFAULT_REGION) -> Column:
    """First matching rule's region for the upper-cased text, as one CASE expression."""
    text = F.col(text) if isinstance(text, str) else text
    upper = F.upper(text)
    result = None
    for keywords, region in rules:
        hit = None
        for keyword in keywords:
            test = upper.contains(keyword)
            hit = test if hit is None else (hit | test)
        result = F.when(hit, F.lit(region)) if result is None else result.when(hit, F.lit(region))
    if result is None:
        return F.when(text.isNotNull(), F.lit(default))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(result.otherwise(F.lit(default)))
