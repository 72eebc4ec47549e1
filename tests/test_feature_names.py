"""Pin the application job's output columns, since downstream models reference them by name."""

from riskloom.plans.applications import application_features

COLUMNS = """
sk_id_curr name_contract_type code_gender name_education_type organization_type occupation_type
reg_city_not_work_city cnt_children cnt_fam_members amt_income_total amt_credit amt_annuity
amt_goods_price amt_req_credit_bureau_year days_birth days_employed days_registration
days_id_publish days_last_phone_change own_car_age ext_source_1 ext_source_2 ext_source_3
apartments_avg basementarea_avg nonlivingarea_avg years_build_avg elevators_avg officer_note type
annuity_income_percentage car_to_birth_ratio car_to_employ_ratio children_ratio
credit_to_annuity_ratio credit_to_goods_ratio credit_to_income_ratio days_employed_percentage
income_credit_percentage income_per_child income_per_person payment_rate phone_to_birth_ratio
phone_to_employ_ratio cnt_non_child child_to_non_child_ratio income_per_non_child credit_per_person
credit_per_child credit_per_non_child external_sources_weighted short_employment young_age
external_sources_min external_sources_max external_sources_sum external_sources_mean
external_sources_nanmedian code_gender_name_education_type_max_amt_annuity
code_gender_name_education_type_max_amt_credit code_gender_name_education_type_mean_ext_source_1
code_gender_name_education_type_mean_ext_source_2 code_gender_name_education_type_max_own_car_age
code_gender_name_education_type_sum_own_car_age code_gender_organization_type_mean_amt_annuity
code_gender_organization_type_mean_amt_income_total
code_gender_organization_type_mean_days_registration code_gender_organization_type_mean_ext_source_1
code_gender_organization_type_mean_ext_source_3 code_gender_reg_city_not_work_city_mean_amt_annuity
code_gender_reg_city_not_work_city_mean_cnt_children
code_gender_reg_city_not_work_city_mean_days_id_publish
code_gender_reg_city_not_work_city_mean_ext_source_3
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_1
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_2
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_3
name_education_type_occupation_type_mean_amt_credit
name_education_type_occupation_type_mean_amt_req_credit_bureau_year
name_education_type_occupation_type_mean_apartments_avg
name_education_type_occupation_type_mean_basementarea_avg
name_education_type_occupation_type_mean_ext_source_1
name_education_type_occupation_type_mean_ext_source_2
name_education_type_occupation_type_mean_ext_source_3
name_education_type_occupation_type_mean_nonlivingarea_avg
name_education_type_occupation_type_mean_own_car_age
name_education_type_occupation_type_mean_years_build_avg
name_education_type_occupation_type_reg_city_not_work_city_mean_elevators_avg
name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_1
name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_3
occupation_type_mean_amt_annuity occupation_type_mean_cnt_children
occupation_type_mean_cnt_fam_members occupation_type_mean_days_birth
occupation_type_mean_days_employed occupation_type_mean_days_id_publish
occupation_type_mean_days_registration occupation_type_mean_ext_source_1
occupation_type_mean_ext_source_2 occupation_type_mean_ext_source_3
code_gender_name_education_type_max_amt_annuity_diff
code_gender_name_education_type_max_amt_annuity_abs_diff
code_gender_name_education_type_max_amt_credit_diff
code_gender_name_education_type_max_amt_credit_abs_diff
code_gender_name_education_type_mean_ext_source_1_diff
code_gender_name_education_type_mean_ext_source_1_abs_diff
code_gender_name_education_type_mean_ext_source_2_diff
code_gender_name_education_type_mean_ext_source_2_abs_diff
code_gender_name_education_type_max_own_car_age_diff
code_gender_name_education_type_max_own_car_age_abs_diff
code_gender_organization_type_mean_amt_annuity_diff
code_gender_organization_type_mean_amt_annuity_abs_diff
code_gender_organization_type_mean_amt_income_total_diff
code_gender_organization_type_mean_amt_income_total_abs_diff
code_gender_organization_type_mean_days_registration_diff
code_gender_organization_type_mean_days_registration_abs_diff
code_gender_organization_type_mean_ext_source_1_diff
code_gender_organization_type_mean_ext_source_1_abs_diff
code_gender_organization_type_mean_ext_source_3_diff
code_gender_organization_type_mean_ext_source_3_abs_diff
code_gender_reg_city_not_work_city_mean_amt_annuity_diff
code_gender_reg_city_not_work_city_mean_amt_annuity_abs_diff
code_gender_reg_city_not_work_city_mean_cnt_children_diff
code_gender_reg_city_not_work_city_mean_cnt_children_abs_diff
code_gender_reg_city_not_work_city_mean_days_id_publish_diff
code_gender_reg_city_not_work_city_mean_days_id_publish_abs_diff
code_gender_reg_city_not_work_city_mean_ext_source_3_diff
code_gender_reg_city_not_work_city_mean_ext_source_3_abs_diff
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_1_diff
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_1_abs_diff
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_2_diff
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_2_abs_diff
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_3_diff
code_gender_name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_3_abs_diff
name_education_type_occupation_type_mean_amt_credit_diff
name_education_type_occupation_type_mean_amt_credit_abs_diff
name_education_type_occupation_type_mean_amt_req_credit_bureau_year_diff
name_education_type_occupation_type_mean_amt_req_credit_bureau_year_abs_diff
name_education_type_occupation_type_mean_apartments_avg_diff
name_education_type_occupation_type_mean_apartments_avg_abs_diff
name_education_type_occupation_type_mean_basementarea_avg_diff
name_education_type_occupation_type_mean_basementarea_avg_abs_diff
name_education_type_occupation_type_mean_ext_source_1_diff
name_education_type_occupation_type_mean_ext_source_1_abs_diff
name_education_type_occupation_type_mean_ext_source_2_diff
name_education_type_occupation_type_mean_ext_source_2_abs_diff
name_education_type_occupation_type_mean_ext_source_3_diff
name_education_type_occupation_type_mean_ext_source_3_abs_diff
name_education_type_occupation_type_mean_nonlivingarea_avg_diff
name_education_type_occupation_type_mean_nonlivingarea_avg_abs_diff
name_education_type_occupation_type_mean_own_car_age_diff
name_education_type_occupation_type_mean_own_car_age_abs_diff
name_education_type_occupation_type_mean_years_build_avg_diff
name_education_type_occupation_type_mean_years_build_avg_abs_diff
name_education_type_occupation_type_reg_city_not_work_city_mean_elevators_avg_diff
name_education_type_occupation_type_reg_city_not_work_city_mean_elevators_avg_abs_diff
name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_1_diff
name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_1_abs_diff
name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_3_diff
name_education_type_occupation_type_reg_city_not_work_city_mean_ext_source_3_abs_diff
occupation_type_mean_amt_annuity_diff occupation_type_mean_amt_annuity_abs_diff
occupation_type_mean_cnt_children_diff occupation_type_mean_cnt_children_abs_diff
occupation_type_mean_cnt_fam_members_diff occupation_type_mean_cnt_fam_members_abs_diff
occupation_type_mean_days_birth_diff occupation_type_mean_days_birth_abs_diff
occupation_type_mean_days_employed_diff occupation_type_mean_days_employed_abs_diff
occupation_type_mean_days_id_publish_diff occupation_type_mean_days_id_publish_abs_diff
occupation_type_mean_days_registration_diff occupation_type_mean_days_registration_abs_diff
occupation_type_mean_ext_source_1_diff occupation_type_mean_ext_source_1_abs_diff
occupation_type_mean_ext_source_2_diff occupation_type_mean_ext_source_2_abs_diff
occupation_type_mean_ext_source_3_diff occupation_type_mean_ext_source_3_abs_diff
""".split()


def test_application_feature_names_and_order(spark, small_dir):
    assert len(COLUMNS) == 179
    assert application_features(spark, small_dir).columns == COLUMNS
