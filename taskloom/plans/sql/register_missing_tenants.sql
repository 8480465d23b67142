FROM tenants
UNION SELECT tenant, ({{now}}) FROM tasks ANTI JOIN tenants USING (tenant)
