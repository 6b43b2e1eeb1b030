SELECT 'residual' AS partner, hr, residual AS balance FROM ${hourly_residual}
