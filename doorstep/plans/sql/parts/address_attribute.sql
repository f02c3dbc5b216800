{{trimmed list_filter(params, lambda param: param.value <> '' AND regexp_matches(lower(param.name), 'располож|местополож|адрес|manzil|address|location'))[1].value}}
