SELECT prd_nm FROM crm_prd_info WHERE regexp_matches(prd_nm, '^ +[^ ]')
