"""Default deadline policies for deployments without their own policy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.schemas import STATE_POLICIES
from casewatch.sources.tables import create_local_table

# States grouped by (policy, min_hours, max_hours). Names are matched exactly, so the doubled I in
# ARBEIDSLEDIIG means that the correctly spelled state falls back to the night policy.
STANDARD_POLICIES = {
    ("spread", 48, 71): (
        "AVVENTER_REVURDERING",
        "AVVENTER_BLOKKERENDE_PERIODE",
        "AVVENTER_SØKNAD_FOR_OVERLAPPENDE_PERIODE",
        "AVVENTER_INNTEKTSOPPLYSNINGER_FOR_ANNEN_ARBEIDSGIVER",
        "AVVENTER_REFUSJONSOPPLYSNINGER_ANNEN_PERIODE",
        "AVVENTER_AVSLUTTET_UTEN_UTBETALING",
        "SELVSTENDIG_AVVENTER_BLOKKERENDE_PERIODE",
        "SELVSTENDIG_AVVENTER_REVURDERING",
        "FRILANS_AVVENTER_BLOKKERENDE_PERIODE",
        "ARBEIDSLEDIIG_AVVENTER_BLOKKERENDE_PERIODE",
        "AVVENTER_ANNULLERING",
    ),
    ("spread", 120, 167): (
        "AVVENTER_GODKJENNING_REVURDERING",
        "AVVENTER_GODKJENNING",
        "SELVSTENDIG_AVVENTER_GODKJENNING_REVURDERING",
        "SELVSTENDIG_AVVENTER_GODKJENNING",
    ),
    ("spread", 35, 37): ("AVVENTER_INNTEKTSMELDING",),
    ("fixed", 0, 0): (
        "AVVENTER_INFOTRYGDHISTORIKK",
        "AVVENTER_A_ORDNINGEN",
        "AVVENTER_VILKÅRSPRØVING",
        "AVVENTER_VILKÅRSPRØVING_REVURDERING",
        "AVVENTER_HISTORIKK_REVURDERING",
        "AVVENTER_HISTORIKK",
        "SELVSTENDIG_AVVENTER_VILKÅRSPRØVING",
        "SELVSTENDIG_AVVENTER_VILKÅRSPRØVING_REVURDERING",
        "SELVSTENDIG_AVVENTER_HISTORIKK",
        "SELVSTENDIG_AVVENTER_HISTORIKK_REVURDERING",
        "SELVSTENDIG_AVVENTER_INFOTRYGDHISTORIKK",
        "FRILANS_AVVENTER_INFOTRYGDHISTORIKK",
        "ARBEIDSLEDIG_AVVENTER_INFOTRYGDHISTORIKK",
    ),
    ("business", 0, 0): (
        "AVVENTER_REVURDERING_TIL_UTBETALING",
        "AVVENTER_ANNULLERING_TIL_UTBETALING",
        "TIL_UTBETALING",
        "SELVSTENDIG_TIL_UTBETALING",
        "AVVENTER_SIMULERING_REVURDERING",
        "TIL_ANNULLERING",
        "AVVENTER_SIMULERING",
        "SELVSTENDIG_AVVENTER_SIMULERING_REVURDERING",
        "SELVSTENDIG_AVVENTER_REVURDERING_TIL_UTBETALING",
        "SELVSTENDIG_AVVENTER_SIMULERING",
    ),
    ("never", 0, 0): (
        "START",
        "SELVSTENDIG_START",
        "FRILANS_START",
        "ARBEIDSLEDIG_START",
        "AVVENTER_GJENNOMFØRT_REVURDERING",
        "REVURDERING_FEILET",
        "UTBETALING_FEILET",
        "AVSLUTTET_UTEN_UTBETALING",
        "TIL_INFOTRYGD",
        "AVSLUTTET",
        "SELVSTENDIG_AVSLUTTET",
    ),
}


def standard_policies(spark: SparkSession) -> DataFrame:
    rows = [
        (state, *rule) for rule, states in STANDARD_POLICIES.items() for state in states
    ]
    return create_local_table(spark, rows, STATE_POLICIES.ddl)
