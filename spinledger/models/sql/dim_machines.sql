SELECT *
FROM silver_machines AS machine (cd_maquina, cd_lavanderia, ds_maquina, ds_servico)
