"""Explicit schemas for the input tables, so that no job depends on schema inference."""

APPLICANT_KEY = "sk_id_curr"
LOAN_KEY = "sk_id_prev"
LABEL = "target"

_APPLICATION_FIELDS = """
    name_contract_type string, flag_own_car string, flag_own_realty string, cnt_children int,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
    name_type_suite string, name_income_type string, name_education_type string,
    name_family_status string, name_housing_type string, region_code string, branch_code string,
    employer_name string, occupation_type string, organization_type string,
    weekday_appr_process_start string, hour_appr_process_start int,
    region_population_relative double, days_birth int, days_employed int,
    days_registration double, days_id_publish int, days_last_phone_change double,
    region_rating_client int, own_car_age double, cnt_fam_members double, flag_mobil int,
    flag_phone int, flag_email int, flag_document_1 int, flag_document_2 int, flag_document_3 int,
    ext_source_1 double, ext_source_2 double, ext_source_3 double, livingarea_avg double,
    commonarea_avg double, landarea_avg double, wallsmaterial_mode string,
    obs_30_cnt_social_circle double, def_30_cnt_social_circle double,
    amt_req_credit_bureau_year double
"""

SOURCE_SCHEMAS = {
    "application_train": f"sk_id_curr bigint, target int, {_APPLICATION_FIELDS}",
    "application_test": f"sk_id_curr bigint, {_APPLICATION_FIELDS}",
    "previous_application": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double,
        amt_application double, amt_credit double, amt_down_payment double,
        amt_goods_price double, weekday_appr_process_start string, hour_appr_process_start int,
        rate_interest_primary double, name_contract_status string, days_decision int,
        code_reject_reason string, name_type_suite string, name_goods_category string,
        channel_type string, cnt_payment double, days_termination double
    """,
    "credit_card_balance": """
        row_id bigint, sk_id_prev bigint, sk_id_curr bigint, months_balance int,
        amt_balance double, amt_credit_limit_actual double, amt_drawings_atm_current double,
        amt_drawings_current double, amt_payment_current double, cnt_drawings_current int,
        cnt_instalment_mature_cum double, name_contract_status string, sk_dpd int, sk_dpd_def int
    """,
    "bureau": """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string,
        days_credit int, credit_day_overdue int, days_credit_enddate double,
        amt_credit_max_overdue double, cnt_credit_prolong int, amt_credit_sum double,
        amt_credit_sum_debt double, credit_type string, days_credit_update int, amt_annuity double
    """,
    "pos_cash_balance": """
        row_id bigint, sk_id_prev bigint, sk_id_curr bigint, months_balance int,
        cnt_instalment double, cnt_instalment_future double, name_contract_status string,
        sk_dpd int, sk_dpd_def int
    """,
    "installments_payments": """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double,
        num_instalment_number int, days_instalment double, days_entry_payment double,
        amt_instalment double, amt_payment double
    """,
    "bureau_balance": "sk_id_bureau bigint, months_balance int, status string",
}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "application_csv": "file_id bigint, line_no int, raw_line string",
    "search_trials": """
        trial_id bigint, search_id bigint, stage int, num_leaves int, max_depth int, max_bin int,
        min_data_in_leaf int, feature_fraction double, bagging_fraction double, bagging_freq int,
        lambda_l1 double, lambda_l2 double, min_split_gain double
    """,
    "cv_log": "trial_id bigint, fold int, boost_round int, fold_auc double",
    "epoch_log": "run_id bigint, epoch int, train_auc double, valid_auc double",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string
    """,
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string
    """,
}

# Fields that a raw application file may contain, keyed by output column name.
RAW_APPLICATION_FIELDS = {
    "sk_id_curr": "bigint",
    "target": "int",
    "name_contract_type": "string",
    "cnt_children": "int",
    "amt_income_total": "double",
    "amt_credit": "double",
    "employer_name": "string",
    "occupation_type": "string",
    "days_birth": "int",
    "ext_source_2": "double",
}


def declared_types(table: str) -> dict[str, str]:
    """Return a mapping of a table's column names to SQL types, in schema order."""
    return dict(field.split() for field in SCHEMAS[table].split(","))
