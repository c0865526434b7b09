SELECT contract, nmi, suffix, state, contract_start_date, contract_end_date, class_code, patch,
       retail_tariff, retail_tariff_type, network_tariff, network_tariff_type,
       logical_register_number, rate_type
FROM kept_registers
