SELECT nullif(COLUMNS(* EXCLUDE (decimals)), ''), decimals FROM dim_tokens
